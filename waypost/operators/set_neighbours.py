"""Exact nearest-neighbour search over small sets, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import Scorer, Similarity, set_similarities
from waypost.operators.ranking import top_per_group
from waypost.operators.tiles import best_matches
from waypost.workspace import pin, checkpoint_with_metrics, get_shuffle_partitions

MAX_INDEXED_SET_SIZE = 10


def is_large_set() -> Column:
    """Return whether ``members`` has too many subsets to enumerate."""
    return F.size("members") > MAX_INDEXED_SET_SIZE


def find_nearest_sets(
    items: DataFrame,
    similarity: Similarity,
    k: int,
    min_shared: int = 1,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours with the same ``scope`` values, breaking ties by ascending ID.

    ``items`` has an ``id``, sorted ``members`` and a ``size``. ``similarity`` must increase
    with the overlap and decrease with the other item's size. The result has ``id``, ``rank``,
    ``other_id``, ``n_shared`` and ``similarity``.

    Items are deduplicated by scope, members and size, and each distinct set (identified by ``kind``) is
    searched once. Among the items containing a given subset, the smallest are the most similar to any
    item that shares exactly that subset. It is therefore enough to build an inverted index of the top few
    items per subset and look up each set's subsets in it, which is linear in the number of distinct sets.
    Only sets with too many subsets are instead scored against their whole scope, using matrix products.
    """
    n_candidates = k + 1
    set_key_cols = [*scope, "members", "size"]
    items = items.filter(F.size("members") >= min_shared)
    distinct_sets = (
        top_per_group(items, set_key_cols, ["id"], n_candidates)
        .groupBy(*set_key_cols)
        .agg(F.min("id").alias("kind"), F.collect_list("id").alias("ids"))
    )
    # There are few rows, but each explodes into many subsets, so repartition across all tasks first.
    distinct_sets = distinct_sets.repartition(
        get_shuffle_partitions(items.sparkSession), "kind"
    )
    distinct_sets, metrics = checkpoint_with_metrics(
        distinct_sets, n_wide=F.count_if(is_large_set())
    )

    small_sets = distinct_sets.filter(~is_large_set())
    large_sets = distinct_sets.filter(is_large_set())
    candidates = _find_candidates_by_subset(small_sets, scope, n_candidates, min_shared)
    if metrics["n_wide"]:
        scorer = partial(set_similarities, similarity=similarity, min_shared=min_shared)
        for query_sets, candidate_sets in (
            (large_sets, distinct_sets),
            (small_sets, large_sets),
        ):
            candidates = candidates.unionByName(
                _find_candidates_by_tile(
                    query_sets, candidate_sets, scope, scorer, n_candidates
                )
            )

    # A candidate can match on several shared subsets; the largest one is the true overlap.
    overlaps = (
        candidates.repartition("kind")
        .groupBy("kind", "size", "other_id", "other_size")
        .agg(F.max("n_shared").alias("n_shared"))
    )
    score = similarity(F.col("n_shared"), F.col("size"), F.col("other_size"))
    neighbour = F.struct((-score).alias("negated"), "other_id", "n_shared")
    neighbour_lists = overlaps.groupBy("kind").agg(
        F.slice(F.sort_array(F.collect_list(neighbour)), 1, n_candidates).alias(
            "neighbours"
        )
    )
    neighbours_excluding_self = F.slice(
        F.filter("neighbours", lambda x: x.other_id != F.col("id")), 1, k
    )
    neighbours_by_set = pin(
        distinct_sets.join(neighbour_lists, "kind").select(*set_key_cols, "neighbours")
    )
    return (
        join_skew_aware(items, neighbours_by_set, set_key_cols, source=items)
        .select(
            "id", F.posexplode(neighbours_excluding_self).alias("position", "found")
        )
        .selectExpr(
            "id",
            "position + 1 AS rank",
            "found.other_id",
            "found.n_shared",
            "-found.negated AS similarity",
        )
    )


def _find_candidates_by_subset(
    distinct_sets: DataFrame, scope: Sequence[str], n_candidates: int, min_shared: int
) -> DataFrame:
    """For each set, return the top items indexed under each of its subsets, with the subset size as ``n_shared``."""
    subsets = (
        distinct_sets.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(members)) - 1)) AS mask"
        )
        .filter(f"bit_count(mask) >= {min_shared}")
        .withColumn(
            "subset", F.expr("filter(members, (member, i) -> getbit(mask, i) = 1)")
        )
    )
    postings = F.expr(
        "transform(ids, id -> struct(size AS other_size, id AS other_id))"
    )
    subset_index = (
        top_per_group(subsets, [*scope, "subset"], ["size", "kind"], n_candidates)
        .groupBy(*scope, "subset")
        .agg(
            F.slice(
                F.sort_array(F.flatten(F.collect_list(postings))), 1, n_candidates
            ).alias("leaders")
        )
        .filter("size(leaders) > 1")
    )
    matches = join_skew_aware(
        subsets, pin(subset_index), [*scope, "subset"], source=subsets
    )
    return matches.selectExpr(
        "kind", "size", "size(subset) AS n_shared", "inline(leaders)"
    )


def _find_candidates_by_tile(
    query_sets: DataFrame,
    candidate_sets: DataFrame,
    scope: Sequence[str],
    scorer: Scorer,
    n_candidates: int,
) -> DataFrame:
    """For each query set, return the items of its top candidate sets. Tiles emit only their top matches."""
    queries = query_sets.selectExpr(*scope, "kind AS query", "members", "size")
    items = candidate_sets.selectExpr(*scope, "kind AS item", "members", "size")
    candidate_details = candidate_sets.selectExpr(
        "kind AS item", "members AS other_members", "size AS other_size", "ids"
    )
    return (
        best_matches(queries, items, scope, scorer, n_candidates)
        .join(queries, "query")
        .join(candidate_details, "item")
        .withColumn("n_shared", F.size(F.array_intersect("members", "other_members")))
        .selectExpr(
            "query AS kind",
            "size",
            "n_shared",
            "other_size",
            "explode(ids) AS other_id",
        )
    )
