"""Build an approximate k-nearest-neighbour graph with NN-descent, which searches the neighbours of neighbours.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures", 2011. Each iteration runs a few joins whose row counts are linear in the number of vectors, and
no join key has more than a small multiple of ``degree`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.shipping import ship_library
from waypost.llm.vectors import as_matrix, is_comparable, infer_embedding_dim
from waypost.operators.ranking import number_rows, top_per_group
from waypost.scratch import Scratch, write_and_reread
from waypost.workspace import make_temp_path, compute_num_partitions

# A ``circle`` is a neighbourhood: a group of nodes that are compared pairwise. A node's initial
# neighbours are the nearest in each of a few random neighbourhoods of roughly this size.
RANDOM_CIRCLES = 2
RANDOM_CIRCLE_SIZE = 512
# Number of candidates generated per member of a neighbourhood. Each node belongs to many neighbourhoods.
PROPOSALS_PER_CIRCLE = 3
COMPONENTS_PER_TASK = 2**23


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph with one node per distinct vector.

    ``nodes`` has the columns ``node`` (1 to ``size``), ``embedding``, ``vec_ids`` and ``neighbours``.
    ``vec_ids`` holds the smallest ``degree + 1`` ids with that vector. Ties are broken by smallest id, so
    further duplicates can never appear in a result of up to ``degree`` neighbours.
    """

    nodes: DataFrame
    size: int
    length: int
    degree: int


def build_neighbour_graph(
    vectors: DataFrame,
    degree: int = 32,
    iterations: int | None = None,
    tolerance: float = 0.02,
    seed: int = 42,
) -> NeighbourGraph:
    """Connect each vector to its approximate ``degree`` nearest neighbours and up to as many reverse neighbours.

    Uses Euclidean distance. Stops after ``iterations`` (by default the estimated graph diameter), or once
    the fraction of edges changed by an iteration falls below ``tolerance``.

    Rows are skipped if their id is null, or their vector is null, zero, not of the inferred dimension,
    or has a null or non-finite component. Duplicate vectors and duplicate rows share one node. Other
    columns are not read. The graph is written to the shared directory.
    """
    spark = vectors.sparkSession
    dim = infer_embedding_dim(vectors)
    ship_library(spark)
    valid_vectors = (
        vectors.select("vec_id", "embedding")
        .filter(F.col("vec_id").isNotNull() & is_comparable(dim))
        .distinct()
    )
    by_embedding = top_per_group(
        valid_vectors, ["embedding"], ["vec_id"], degree + 1
    ).groupBy("embedding")
    with Scratch(spark) as scratch:
        distinct = scratch.keep(
            by_embedding.agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
        )
        nodes, size = number_rows(
            distinct, [F.col("vec_ids")[0], F.xxhash64("embedding")], "node"
        )
        n_partitions = compute_num_partitions(
            spark, size * 2 * degree * dim, COMPONENTS_PER_TASK
        )

        n_buckets = math.ceil(size / RANDOM_CIRCLE_SIZE) or 1
        buckets = [
            i * n_buckets + F.pmod(F.xxhash64(F.lit(seed + i), "node"), n_buckets)
            for i in range(RANDOM_CIRCLES)
        ]
        members = nodes.withColumns({"radius": F.lit(math.inf), "is_new": F.lit(True)})
        members = members.withColumn("circle", F.explode(F.array(*buckets)))
        edges = scratch.keep(
            _select_nearest_links(
                _generate_candidates(
                    members, math.ceil(degree / RANDOM_CIRCLES), n_partitions
                ),
                degree,
            )
        )
        for _ in range(
            estimate_graph_diameter(size, degree) if iterations is None else iterations
        ):
            refined = _select_nearest_links(
                edges.drop("rank").union(
                    _find_two_hop_candidates(edges, nodes, degree, n_partitions)
                ),
                degree,
            )
            edges, metrics = scratch.keep_measured(
                refined, changed=F.avg(F.col("is_new").cast("int"))
            )
            if (metrics["changed"] or 0) < tolerance:
                break

        adjacency = (
            _build_neighbourhoods(edges, degree)
            .groupBy("node")
            .agg(F.collect_set("circle").alias("neighbours"))
        )
        graph = nodes.join(adjacency, "node", "left").withColumn(
            "neighbours", F.coalesce("neighbours", F.array())
        )
        return NeighbourGraph(
            write_and_reread(graph, make_temp_path(spark, "neighbour-graph")),
            size,
            dim,
            degree,
        )


def estimate_graph_diameter(size: int, degree: int) -> int:
    """Estimate the diameter, in hops, of a random graph with ``size`` nodes. The result is at least three."""
    return max(3, round(math.log(max(size, 1), max(degree, 2))))


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Assign each ``node`` to the neighbourhoods (``circle``) of its neighbours and nearest reverse neighbours."""
    reverse_edges = top_per_group(edges, ["other"], ["distance", "node"], degree)
    forward_edges = edges.selectExpr("node", "other AS circle", "is_new")
    return forward_edges.union(
        reverse_edges.selectExpr("other AS node", "node AS circle", "is_new")
    )


def _find_two_hop_candidates(
    edges: DataFrame, nodes: DataFrame, degree: int, n_partitions: int
) -> DataFrame:
    """Generate candidate edges between each node's neighbours. A candidate must be within its node's ``radius``."""
    radii = edges.filter(F.col("rank") == degree).selectExpr(
        "node", "distance AS radius"
    )
    neighbourhoods = _build_neighbourhoods(edges, degree).toDF(
        "circle", "node", "is_new"
    )
    members = neighbourhoods.join(
        nodes.join(radii, "node", "left").fillna(math.inf, "radius"), "node"
    )
    return _generate_candidates(members, PROPOSALS_PER_CIRCLE, n_partitions)


def _generate_candidates(
    members: DataFrame, top_k: int, n_partitions: int
) -> DataFrame:
    """Return the nearest ``other`` members and their ``distance`` for each ``node`` in each neighbourhood."""
    partitioned = members.select(
        "circle", "node", "is_new", "radius", "embedding"
    ).repartition(n_partitions, "circle")
    candidates = partitioned.sortWithinPartitions(
        "circle", "node", F.desc("is_new")
    ).mapInArrow(
        lambda batches: (
            _compare_members(table, top_k)
            for table in _rebatch_by_neighbourhood(batches)
        ),
        "node bigint, other bigint, distance double",
    )
    return candidates.withColumn("is_new", F.lit(None).cast("boolean"))


def _select_nearest_links(candidates: DataFrame, degree: int) -> DataFrame:
    """Deduplicate edges and keep each node's ``degree`` nearest. An edge is new if all its ``is_new`` are null."""
    deduplicated = (
        candidates.repartition("node")
        .groupBy("node", "other")
        .agg(
            F.min("distance").alias("distance"),
            (F.count("is_new") == 0).alias("is_new"),
        )
    )
    return top_per_group(deduplicated, ["node"], ["distance", "other"], degree)


def _rebatch_by_neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``circle`` so that no neighbourhood is split across batches."""
    buffer = []
    for batch in batches:
        group_ids = batch["circle"].to_numpy()
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compare_members(members: pa.Table, top_k: int) -> pa.RecordBatch:
    group_ids = members["circle"].to_numpy()
    nodes = members["node"].to_numpy()
    members = members.filter(
        (np.diff(group_ids, prepend=-1) != 0) | (np.diff(nodes, prepend=-1) != 0)
    )
    group_ids, nodes, is_new, radii = (
        members[name].to_numpy() for name in ("circle", "node", "is_new", "radius")
    )
    vectors = as_matrix(members["embedding"]).astype(np.float64)
    nearest = np.zeros((len(nodes), top_k), np.int64)
    sq_distances = np.full(nearest.shape, np.inf)
    for start, end in pairwise(
        np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    ):
        # Centre on one member to avoid losing precision for vectors far from the origin.
        centred = vectors[start:end] - vectors[start]
        is_old = ~is_new[start:end]
        dot_products = centred @ centred.T
        pairwise_sq_distances = (
            dot_products.diagonal()
            + dot_products.diagonal()[:, None]
            - 2 * dot_products
        )
        pairwise_sq_distances[is_old & is_old[:, None]] = np.inf
        np.fill_diagonal(pairwise_sq_distances, np.inf)
        k = min(top_k, end - start)
        top_indices = np.argpartition(pairwise_sq_distances, k - 1, axis=1)[:, :k]
        nearest[start:end, :k] = start + top_indices
        sq_distances[start:end, :k] = pairwise_sq_distances[
            np.arange(end - start)[:, None], top_indices
        ]
    distances = np.sqrt(np.maximum(sq_distances, 0))
    rows, columns = np.nonzero(distances < radii[:, None])
    candidates = {
        "node": nodes[rows],
        "other": nodes[nearest[rows, columns]],
        "distance": distances[rows, columns],
    }
    return pa.record_batch(candidates)
