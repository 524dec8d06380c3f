"""Exact top-k maximum inner product search over model factors, without scoring every user-place pair.

A prediction is bounded by the product of the user and place vector norms. Places are therefore scanned by
descending norm, and a user's search stops once no remaining place can enter their top k (Teflioudi,
Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.numeric import norm
from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import (
    dot_products,
    search_by_descending_norm,
    to_lists,
    to_matrix,
)
from waypost.operators.ranking import top_per_group
from waypost.operators.tiles import best_matches
from waypost.workspace import checkpoint_with_metrics

DEFAULT_TOP_K = 10
HEAD_SIZE = 32_768
QUANTILE_ERROR = 1e-4
BANDS_PER_HALVING = 32
LAST_BAND = 4 * BANDS_PER_HALVING
HEAD_SCAN_SCHEMA = "user_id bigint, vector array<float>, place_ids array<bigint>, scores array<double>, shortest_rival double"


def find_top_places(
    users: DataFrame,
    places: DataFrame,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Return each user's exact top ``k`` places as ``user_id``, ``rank``, ``place_id`` and ``pred_rating``.

    ``users`` and ``places`` hold the model factors, and ``seen`` holds distinct user-place pairs to exclude.
    The head (the ``head_size`` places with the largest norms) is broadcast and scanned without a shuffle.
    The tail is searched only for users whose results could still change. Ties go to the smaller place id.
    """
    places = places.selectExpr(
        "place_id AS item", "place_factors AS vector"
    ).withColumn("length", norm("vector"))
    seen = None if seen is None else seen.selectExpr("user_id", "place_id AS item")
    top_by_norm = _collect_top_by_norm(places, head_size + 1)
    if len(top_by_norm) <= head_size:
        return _explode_recommendations(
            _scan(_with_seen_places(users, seen, places), top_by_norm, k)
        )

    max_tail_norm = top_by_norm["length"][head_size].as_py()
    first_tail_id = top_by_norm["item"][head_size].as_py()
    in_tail = (F.col("length") < max_tail_norm) | (
        (F.col("length") == max_tail_norm) & (F.col("item") >= first_tail_id)
    )
    needs_tail_search = F.col("shortest_rival") <= max_tail_norm
    head_results = _scan(
        _with_seen_places(users, seen, places.filter(~in_tail)),
        top_by_norm[:head_size],
        k,
    )
    head_results, metrics = checkpoint_with_metrics(
        head_results.withColumn("vector", F.when(needs_tail_search, F.col("vector"))),
        shortest=F.min(F.when(needs_tail_search, F.col("shortest_rival"))),
    )
    if metrics["shortest"] is None:
        return _explode_recommendations(head_results)
    candidates = places.filter(in_tail & (F.col("length") >= metrics["shortest"]))
    return _explode_recommendations(head_results.filter(~needs_tail_search)).union(
        _search_tail(
            head_results.filter(needs_tail_search), candidates, max_tail_norm, k, seen
        )
    )


def _search_tail(
    head_results: DataFrame,
    tail: DataFrame,
    max_tail_norm: float,
    k: int,
    seen: DataFrame | None,
) -> DataFrame:
    """Search only the norm bands that could improve each user's top ``k``, and merge with the head results."""
    bands = F.explode(F.sequence(F.lit(0), _norm_band("shortest_rival", max_tail_norm)))
    queries = head_results.select(
        F.col("user_id").alias("query"), "vector", bands.alias("band")
    )
    tail = tail.select(
        "item", "vector", _norm_band("length", max_tail_norm).alias("band")
    )
    excluded = None
    if seen is not None:
        seen_pairs = join_skew_aware(
            seen, head_results.select("user_id"), "user_id", "left_semi"
        ).toDF("query", "item")
        excluded = join_skew_aware(seen_pairs, tail.drop("vector"), "item")
    tail_results = best_matches(
        queries, tail, ["band"], dot_products, k, excluded
    ).select("query", "rank", "item", "score")
    return top_per_group(
        _explode_recommendations(head_results).union(tail_results),
        ["user_id"],
        [F.desc("pred_rating"), "place_id"],
        k,
    )


def _collect_top_by_norm(places: DataFrame, n: int) -> pa.Table:
    """Collect the top ``n`` places by norm. Large catalogues are prefiltered by quantile to avoid sending ``n`` rows per task."""
    n_places = places.count()
    if n_places > 100 * n:
        (min_norm,) = places.approxQuantile(
            "length", [1 - n / n_places - 2 * QUANTILE_ERROR], QUANTILE_ERROR
        )
        places = places.filter(F.col("length") >= min_norm)
    return places.orderBy(F.desc("length"), "item").limit(n).toArrow()


def _with_seen_places(
    users: DataFrame, seen: DataFrame | None, head: DataFrame
) -> DataFrame:
    """Add each user's seen places as ``skipped``, restricted to the head to bound the array size for hot keys."""
    if seen is None:
        return users.withColumn("skipped", F.lit(None).cast("array<bigint>"))
    seen_in_head = seen.join(F.broadcast(head.select("item")), "item", "left_semi")
    return users.join(
        seen_in_head.groupBy("user_id").agg(F.collect_list("item").alias("skipped")),
        "user_id",
        "left",
    )


def _scan(users: DataFrame, head: pa.Table, k: int) -> DataFrame:
    """Return one ``HEAD_SCAN_SCHEMA`` row per user: their top ``k`` in the head and the minimum norm needed to enter it."""
    spark = users.sparkSession
    if not len(head):
        return spark.createDataFrame([], HEAD_SCAN_SCHEMA)
    head_broadcast = spark.sparkContext.broadcast(
        (head["item"].to_numpy(), to_matrix(head["vector"]))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = batch["user_factors"]
            place_ids, scores, norm_thresholds = search_by_descending_norm(
                to_matrix(vectors), batch["skipped"], *head_broadcast.value, k
            )
            valid_mask = np.isfinite(scores)
            columns = [
                batch["user_id"],
                vectors,
                to_lists(place_ids, valid_mask),
                to_lists(scores, valid_mask),
                norm_thresholds,
            ]
            yield pa.record_batch(
                columns,
                names=["user_id", "vector", "place_ids", "scores", "shortest_rival"],
            )

    return users.select("user_id", "user_factors", "skipped").mapInArrow(
        scan_partition, HEAD_SCAN_SCHEMA
    )


def _explode_recommendations(head_results: DataFrame) -> DataFrame:
    exploded = head_results.selectExpr(
        "user_id", "scores", "posexplode(place_ids) AS (position, place_id)"
    )
    return exploded.selectExpr(
        "user_id", "position + 1 AS rank", "place_id", "scores[position] AS pred_rating"
    )


def _norm_band(norm_col: str, max_tail_norm: float) -> Column:
    """Bucket norms into log-scale bands, from band 0 at ``max_tail_norm`` to ``LAST_BAND`` for the smallest and zero norms."""
    log_ratio = F.log2(F.try_divide(F.lit(max_tail_norm), F.col(norm_col)))
    return F.least(F.floor(log_ratio * BANDS_PER_HALVING), F.lit(LAST_BAND)).cast("int")
