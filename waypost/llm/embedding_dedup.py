"""Near-duplicate detection for embeddings, using binary codes to prune pairs before the exact cosine check.

Codes are compared only within LSH buckets. Each band of random hyperplanes hashes the vectors of a
label into buckets. The number of planes per band grows with the label size to keep buckets small, and the
number of bands is chosen so that a pair at the threshold is missed with at most the given probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.binary_codes import Quantiser
from waypost.llm.shipping import ship_library
from waypost.llm.vectors import as_matrix, is_valid_embedding
from waypost.operators.components import connected_components
from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import label_components
from waypost.scratch import Scratch
from waypost.workspace import pin

BUCKET_SIZE = 1024
MIN_PLANES = 2
# Buckets are split into parts of about this size and compared two parts (one tile) at a time to bound task memory.
TILE_SIZE = 2048
ELEMENTS_PER_CHUNK = 2**20
# The rotation matrix is quadratic in the dimension. Above this, skip quantisation and check every pair in a bucket.
MAX_QUANTISED_DIM = 4096
LINKS_SCHEMA = "node bigint, other bigint, n_links bigint"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-6,
    seed: int = 42,
) -> DataFrame:
    """Link vectors of the same ``label`` and dimension whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the row has that id). There are no false
    positives. A pair exactly at the threshold is missed with ``miss_probability``, and more similar pairs less often.

    A row has no links if its label is null, or if its vector is null, empty, all zeros
    or contains a null or non-finite element. Duplicate rows link to each other like any identical vectors,
    which are compared only once. A null id is never used as a component id or kept. Other columns are not read.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError("threshold and miss_chance must lie between 0 and 1")
    ship_library(vectors.sparkSession)
    scope = F.xxhash64("label", F.array_size("embedding"))
    point = F.when(
        F.col("label").isNotNull() & is_valid_embedding(),
        F.xxhash64("label", "embedding"),
    )
    rows = vectors.select(
        "vec_id", "embedding", scope.alias("scope"), point.alias("point")
    )
    with Scratch(vectors.sparkSession) as scratch:
        by_point = rows.filter("point IS NOT NULL").groupBy(
            "point", "scope", "embedding"
        )
        points = scratch.keep(
            by_point.agg(
                F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id")
            )
        )
        max_scope_size = (
            points.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
        )
        matcher = _LshMatcher.sized(max_scope_size, threshold, miss_probability, seed)
        tiles = _assign_tiles(
            scratch.keep(matcher.with_codes(points)), scratch
        ).groupBy("band", "bucket", "low", "high")
        links = scratch.keep(
            tiles.applyInArrow(lambda tile: matcher.match(tile), LINKS_SCHEMA)
        )
        components, n_linked = _resolve_components(points, links, scratch)
        # Give excluded rows their own join key to avoid skew on null keys.
        keyed = rows.select(
            "vec_id", F.coalesce("point", F.xxhash64("vec_id")).alias("point")
        )
        component_id = F.coalesce("component_id", "vec_id")
        return pin(
            join_skew_aware(
                keyed, components, "point", "left", n_table=n_linked
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
            )
        )


def _assign_tiles(encoded: DataFrame, scratch: Scratch) -> DataFrame:
    """Emit each point once per ``band`` and, in a large ``bucket``, once per tile ``(low, high)`` of its ``part``."""
    banded = encoded.select("*", F.posexplode("keys").alias("band", "key"))
    banded = banded.withColumn("bucket", F.xxhash64("scope", "band", "key"))
    n_parts = F.ceil(F.count("*") / TILE_SIZE).alias("n_parts")
    large_buckets, n_large = scratch.keep_counted(
        banded.groupBy("bucket").agg(n_parts).filter("n_parts > 1")
    )
    return (
        join_skew_aware(
            banded, large_buckets, "bucket", "left", source=banded, n_table=n_large
        )
        .fillna(1, "n_parts")
        .selectExpr(
            "*",
            "pmod(point, n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS facing",
        )
        .withColumns(
            {"low": F.least("part", "facing"), "high": F.greatest("part", "facing")}
        )
        .drop("scope", "key", "n_parts", "facing")
    )


def _resolve_components(
    points: DataFrame, links: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return ``n_links`` and ``component_id`` for each ``point`` with a duplicate or a link, plus the row count."""
    link_counts = links.groupBy(F.col("node").alias("point")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(
        links.filter("node != other").drop("n_links")
    ).toDF("point", "component")
    linked, n_linked = scratch.keep_counted(
        points.join(link_counts, "point", "left")
        .join(components, "point", "left")
        .selectExpr(
            "point",
            "first_id",
            "coalesce(component, point) AS component",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    min_ids, n_ids = scratch.keep_counted(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    resolved = join_skew_aware(
        linked, min_ids, "component", source=linked, n_table=n_ids
    )
    return resolved.select("point", "n_links", "component_id"), n_linked


@dataclass(frozen=True)
class _LshMatcher:
    """Random-hyperplane LSH matcher. Holds the band and plane counts, seed and threshold sent to tasks."""

    n_bands: int
    n_planes: int
    seed: int
    threshold: float

    @classmethod
    def sized(
        cls, max_scope_size: int, threshold: float, miss_probability: float, seed: int
    ) -> _LshMatcher:
        n_planes = max(MIN_PLANES, math.ceil(math.log2(max_scope_size / BUCKET_SIZE)))
        collision_probability = (1 - math.acos(threshold) / math.pi) ** n_planes
        n_bands = math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )
        return cls(n_bands, n_planes, seed, threshold)

    def with_codes(self, points: DataFrame) -> DataFrame:
        """Add each point's binary ``code``, correction ``factor`` and bucket ``keys`` (one per band)."""

        @F.arrow_udf("code binary, factor float, keys array<bigint>")
        def encode(embeddings: pa.Array) -> pa.Array:
            lengths = embeddings.value_lengths().to_numpy()
            groups = [
                np.flatnonzero(lengths == length) for length in np.unique(lengths)
            ]
            encoded = pa.concat_arrays(
                [self._encode(embeddings.take(group)) for group in groups]
            )
            return encoded.take(np.argsort(np.concatenate(groups)))

        encoded_points = points.select(
            "point",
            "scope",
            "embedding",
            "n_copies",
            encode("embedding").alias("coded"),
        )
        return encoded_points.select("*", "coded.*").drop("coded")

    def match(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its ``n_links`` and component root (``other``) within the tile."""
        values, norms = _with_norms(tile["embedding"])
        left, right = self._undecided_pairs(tile, values / norms[:, None])
        is_link = np.zeros(len(left), bool)
        for chunk in _chunk_slices(
            len(left), max(1, ELEMENTS_PER_CHUNK // values.shape[1])
        ):
            dot_products = np.einsum(
                "ij,ij->i", values[left[chunk]], values[right[chunk]]
            )
            is_link[chunk] = (
                dot_products / (norms[left[chunk]] * norms[right[chunk]])
                >= self.threshold
            )
        src = np.append(left[is_link], right[is_link])
        dst = np.append(right[is_link], left[is_link])
        n_links = np.bincount(src, tile["n_copies"].to_numpy()[dst], len(tile)).astype(
            np.int64
        )
        # Merge links locally so the tile emits one row per point instead of one per link.
        points = tile["point"].to_numpy()
        roots = label_components(src, dst, len(tile))
        return pa.table(
            {"node": points, "other": points[roots], "n_links": n_links}
        ).filter(n_links > 0)

    def _encode(self, embeddings: pa.Array) -> pa.StructArray:
        """Compute the codes, correction factors and bucket keys for vectors of the same dimension."""
        values, norms = _with_norms(embeddings)
        quantiser, planes = _build_projections(self, values.shape[1])
        codes = np.zeros((len(values), 0), np.uint8)
        factors = np.ones(len(values), np.float32)
        if quantiser:
            codes, factors = quantiser.encode(values / norms[:, None])
        keys = (np.tensordot(values, planes, 1) >= 0) @ (1 << np.arange(self.n_planes))
        columns = [
            pa.array(map(bytes, codes), pa.binary()),
            pa.array(factors),
            pa.array(list(keys)),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "factor", "keys"])

    def _undecided_pairs(
        self, tile: pa.Table, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that are not pruned by their codes and did not collide in an earlier band."""
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        code_indices, query_indices = (
            np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
        )
        quantiser, _ = _build_projections(self, unit_vectors.shape[1])
        if quantiser:
            codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
                len(tile), -1
            )[code_indices]
            factors = tile["factor"].to_numpy()[code_indices]
            estimates = quantiser.estimate(codes, factors, unit_vectors[query_indices])
            rows, columns = np.nonzero(
                estimates >= quantiser.least_estimate(factors, self.threshold)[:, None]
            )
        else:
            rows, columns = np.nonzero(
                np.ones((len(code_indices), len(query_indices)), bool)
            )
        is_new_pair = (rows < columns) | (low != high)
        left = code_indices[rows[is_new_pair]]
        right = query_indices[columns[is_new_pair]]
        for keys in as_matrix(tile["keys"]).T[:band]:
            is_new_pair = keys[left] != keys[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        return left, right


@lru_cache(maxsize=8)
def _build_projections(
    matcher: _LshMatcher, length: int
) -> tuple[Quantiser | None, np.ndarray]:
    """Build the quantiser and the ``(length, n_bands, n_planes)`` hyperplanes, seeded identically in every task."""
    rng = np.random.default_rng(matcher.seed)
    quantiser = Quantiser.random(length, rng) if length <= MAX_QUANTISED_DIM else None
    return quantiser, rng.standard_normal((length, matcher.n_bands, matcher.n_planes))


def _with_norms(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their L2 norms, rescaled by powers of two to prevent overflow when squaring."""
    values = as_matrix(embeddings).astype(np.float64)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)


def _chunk_slices(n: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))
