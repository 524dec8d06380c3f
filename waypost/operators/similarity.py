"""Place-to-place similarity based on tags or shared raters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import tag_set
from waypost.operators import overlaps, set_neighbours
from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import cosine, jaccard, set_similarities
from waypost.operators.ranking import NumberedRows, number_rows, top_per_group
from waypost.operators.recommending import rated_pairs
from waypost.operators.set_neighbours import find_nearest_sets
from waypost.operators.tiles import best_matches
from waypost.workspace import pin, checkpoint_with_count, checkpoint_with_metrics

N_SIMILAR = 10
MIN_SHARED_RATERS = 2
SIMILARITY_DECIMALS = 9
PROLIFIC_FROM = 5_000
BANDS_PER_DOUBLING = 4


def find_similar_by_tags(places: DataFrame, k: int = N_SIMILAR) -> DataFrame:
    """Return each place's ``k`` nearest neighbours in its district by Jaccard similarity of tag sets."""
    items = places.select(
        F.col("place_id").alias("id"), "district", tag_set().alias("members")
    )
    nearest = find_nearest_sets(
        items.withColumn("size", F.size("members")), jaccard, k, scope=["district"]
    )
    return nearest.selectExpr(
        "id AS place_id", "rank", "other_id AS other_place_id", "similarity"
    )


def find_similar_by_raters(
    ratings: DataFrame, k: int = N_SIMILAR, min_shared: int = MIN_SHARED_RATERS
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours by cosine similarity of rater sets, counting all users.

    Generating co-occurring pairs is quadratic in the number of places a user rated, which is prohibitive
    for crawlers and shared accounts. All prolific users are therefore excluded from pair generation. They
    are collected into an array per place, and their overlap is computed by array intersection. All other
    users go through a sparse matrix product. Places that share only prolific users are found by a set
    similarity search if their arrays are small, and otherwise by a search pruned on rater counts.
    """
    interactions, n_prolific, estimated_pairs = _prepare_interactions(ratings)
    places = _index_rated_places(interactions, min_shared)
    top_k = _select_most_similar(
        _score_cooccurring_pairs(
            interactions.filter("NOT is_prolific"), places, estimated_pairs, min_shared
        ),
        k,
    )
    if n_prolific < min_shared:
        return top_k

    prolific_sets = places.rows.filter(F.size("members") >= min_shared).selectExpr(
        "place_id AS id", "members", "size"
    )
    top_k = pin(
        _merged(
            top_k,
            find_nearest_sets(
                prolific_sets.filter(~set_neighbours.is_large_set()),
                cosine,
                k,
                min_shared,
            ),
            k,
        )
    )
    return _merged(
        top_k, _find_large_set_candidates(prolific_sets, top_k, k, min_shared), k
    )


def with_rater_similarity(
    pairs: DataFrame, ratings: DataFrame, min_shared: int = MIN_SHARED_RATERS
) -> DataFrame:
    """Add ``n_shared`` and ``similarity``, as in ``find_similar_by_raters``, to pairs of different places.

    Pairs are keyed by ``place_id`` and ``other_place_id``. Those with fewer than ``min_shared`` shared raters are dropped.
    Co-occurrences are counted once for all pairs, avoiding the cost of per-pair rater intersections for popular places.
    """
    join_keys = ["place_id", "other_place_id"]
    interactions, n_prolific, estimated_pairs = _prepare_interactions(ratings)
    places = _index_rated_places(interactions, min_shared)
    scored = _score_cooccurring_pairs(
        interactions.filter("NOT is_prolific"), places, estimated_pairs, min_shared
    )
    if n_prolific >= min_shared:
        distinct_pairs = (
            pairs.select(*join_keys).filter("place_id != other_place_id").distinct()
        )
        scored = _dedupe_by_max_overlap(
            scored.unionByName(
                _score_pairs_by_prolific_raters(distinct_pairs, places, min_shared)
            )
        )
    scored, n_scored = checkpoint_with_count(scored)
    return join_skew_aware(pairs, scored, join_keys, n_table=n_scored)


def rounded_similarity() -> Column:
    """Return a sort key for the rounded ``similarity``, avoiding the per-row decimal conversion of ``F.round``."""
    return F.floor(F.col("similarity") * 10**SIMILARITY_DECIMALS + 0.5)


def _prepare_interactions(ratings: DataFrame) -> tuple[DataFrame, int, float]:
    """Return distinct interactions, the prolific user count, and the estimated place pairs from all other users.

    Each interaction carries its user's ``is_prolific`` flag and number of history chunks (``parts``).
    """
    pairs = pin(rated_pairs(ratings))
    n_places = F.col("count")
    activity_columns = {
        "parts": overlaps.count_history_chunks(n_places),
        "is_prolific": n_places >= PROLIFIC_FROM,
    }
    is_heavy_user = F.expr("parts > 1 OR is_prolific")
    activity, metrics = checkpoint_with_metrics(
        pairs.groupBy("user_id").count().withColumns(activity_columns),
        squares=F.sum(F.when(~F.col("is_prolific"), n_places**2)),
        n_unusual=F.count_if(is_heavy_user),
        n_prolific=F.count_if("is_prolific"),
    )
    heavy_users = activity.filter(is_heavy_user).drop("count")
    interactions = join_skew_aware(
        pairs,
        heavy_users,
        "user_id",
        "left",
        source=pairs,
        n_table=metrics["n_unusual"],
    )
    return (
        interactions.fillna({"parts": 1, "is_prolific": False}),
        metrics["n_prolific"],
        (metrics["squares"] or 0) / 2,
    )


def _index_rated_places(interactions: DataFrame, min_shared: int) -> NumberedRows:
    """Index places with enough raters by ``slot``, with their rater count (``size``) and prolific raters (``members``)."""
    place_stats = interactions.groupBy("place_id").agg(
        F.count("*").alias("size"),
        F.expr(
            "sort_array(collect_list(user_id) FILTER (WHERE is_prolific)) AS members"
        ),
        F.expr("sum(if(is_prolific, 0, parts)) AS n_parts"),
    )
    places, n_places = number_rows(
        place_stats.filter(F.col("size") >= min_shared), ["size", "place_id"], "slot"
    )
    is_hot = overlaps.overflows_bucket(F.col("n_parts"), n_places - F.col("slot"))
    # Prolific raters can cover part of the minimum overlap; the rest must come from non-prolific raters.
    return NumberedRows(
        places.withColumns(
            {"needed": min_shared - F.size("members"), "is_hot": is_hot}
        ),
        n_places,
    )


def _score_cooccurring_pairs(
    interactions: DataFrame,
    places: NumberedRows,
    estimated_pairs: float,
    min_shared: int,
) -> DataFrame:
    """Compute ``n_shared`` and ``similarity`` for place pairs that share a non-prolific rater, in both directions."""
    slots = places.rows.select("place_id", "slot", "needed", "is_hot")
    partner_lists = overlaps.partner_lists(
        join_skew_aware(
            interactions, slots, "place_id", source=interactions, n_table=places.size
        )
    )
    overlap_counts = overlaps.count_bucketed_overlaps(
        partner_lists.filter("NOT is_hot"), estimated_pairs
    )
    if places.rows.filter("is_hot").count():
        overlap_counts = overlap_counts.union(
            overlaps.count_hot_overlaps(partner_lists.filter("is_hot"))
        )

    left = places.rows.select("slot", "place_id", "size", "members")
    right = left.toDF("other_slot", "other_place_id", "other_size", "other_members")
    for side, key in ((left, "slot"), (right, "other_slot")):
        overlap_counts = join_skew_aware(overlap_counts, side, key, n_table=places.size)
    prolific_overlap_sql = (
        "if(size(members) = 0, 0, size(array_intersect(members, other_members)))"
    )
    symmetric_pairs_sql = "stack(2, place_id, other_place_id, other_place_id, place_id) AS (place_id, other_place_id)"
    return (
        overlap_counts.withColumn(
            "n_shared", F.expr(f"n_users + {prolific_overlap_sql}")
        )
        .filter(F.col("n_shared") >= min_shared)
        .withColumn(
            "similarity", cosine(F.col("n_shared"), F.col("size"), F.col("other_size"))
        )
        .selectExpr(symmetric_pairs_sql, "n_shared", "similarity")
    )


def _score_pairs_by_prolific_raters(
    pairs: DataFrame, places: NumberedRows, min_shared: int
) -> DataFrame:
    """Compute ``n_shared`` and ``similarity`` for the given pairs, counting only shared prolific raters."""
    prolific_sets = places.rows.filter(F.size("members") >= min_shared).select(
        "place_id", "size", "members"
    )
    for side in (
        prolific_sets,
        prolific_sets.toDF("other_place_id", "other_size", "other_members"),
    ):
        pairs = join_skew_aware(pairs, side, side.columns[0])
    similarity = cosine(F.col("n_shared"), F.col("size"), F.col("other_size")).alias(
        "similarity"
    )
    overlap_counts = pairs.withColumn(
        "n_shared", F.size(F.array_intersect("members", "other_members")).cast("bigint")
    )
    return overlap_counts.filter(F.col("n_shared") >= min_shared).select(
        "place_id", "other_place_id", "n_shared", similarity
    )


def _find_large_set_candidates(
    prolific_sets: DataFrame, top_k: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Find the top pairs by prolific raters alone, where at least one set is too large for the set similarity search.

    An overlap cannot exceed the smaller set, so set sizes give an upper bound on cosine similarity. Places are bucketed
    into at most a few hundred size bands, and each place searches only the bands that could improve its ``top_k``.
    """
    size_bucket = F.floor(F.log2("size") * BANDS_PER_DOUBLING)
    prolific_sets = prolific_sets.withColumn("is_wide", set_neighbours.is_large_set())
    # Places with identical members and size tie for every query, so only the first k + 1 can be selected.
    items = (
        top_per_group(prolific_sets, ["members", "size"], ["id"], k + 1)
        .withColumnRenamed("id", "item")
        .drop("rank")
    )
    items = pin(
        items.withColumn("band", size_bucket * 2 + F.col("is_wide").cast("int"))
    )
    bands = items.groupBy("band", "is_wide").agg(
        F.min("size").alias("size"), F.max(F.size("members")).alias("longest")
    )

    def is_candidate_band(band: Column) -> Column:
        upper_bound = cosine(
            F.least(F.size("members"), band["longest"]), F.col("size"), band["size"]
        )
        return (F.col("is_wide") | band["is_wide"]) & (
            upper_bound >= F.col("bar") - 10.0**-SIMILARITY_DECIMALS
        )

    queries = pin(
        prolific_sets.join(
            top_k.filter(F.col("rank") == k).selectExpr(
                "place_id AS id", "similarity AS bar"
            ),
            "id",
            "left",
        )
        .fillna(0, "bar")
        .withColumn("bands", bands.agg(F.collect_list(F.struct("*"))).scalar())
        .withColumn("band", F.explode(F.filter("bands", is_candidate_band)["band"]))
        .selectExpr("id AS query", "members", "size", "band")
    )
    scorer = partial(set_similarities, similarity=cosine, min_shared=min_shared)
    self_pairs = items.selectExpr("band", "item AS query", "item")
    matches = best_matches(
        queries, items, ["band"], scorer, k, self_pairs, SIMILARITY_DECIMALS
    )
    for side in ("query", "item"):
        matches = join_skew_aware(
            matches,
            prolific_sets.selectExpr(f"id AS {side}", f"size AS {side}_size"),
            side,
        )
    return matches.selectExpr(
        "query",
        "rank",
        "item",
        "bigint(rint(score * sqrt(1D * query_size * item_size)))",
        "score",
    )


def _merged(top_k: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    return _select_most_similar(_dedupe_by_max_overlap(top_k.union(candidates)), k)


def _dedupe_by_max_overlap(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs by keeping the maximum overlap, which comes from the search that counted all users."""
    aggregations = (F.max(name).alias(name) for name in ("n_shared", "similarity"))
    return pairs.groupBy("place_id", "other_place_id").agg(*aggregations)


def _select_most_similar(pairs: DataFrame, k: int) -> DataFrame:
    projected = pairs.select("place_id", "other_place_id", "n_shared", "similarity")
    ranked = top_per_group(
        projected, ["place_id"], [rounded_similarity().desc(), "other_place_id"], k
    )
    return ranked.select("place_id", "rank", "other_place_id", "n_shared", "similarity")
