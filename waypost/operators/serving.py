"""Build user-facing recommendation lists from scored candidates and compute their evaluation metrics.

An entry is one row of a user's list: ``user_id``, ``rank``, ``place_id`` and ``pred_rating``.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import UNKNOWN, tag_list
from waypost.functions.numeric import is_finite, two_decimals
from waypost.functions.ratings import is_like
from waypost.functions.text import default_if_empty
from waypost.operators.factor_search import DEFAULT_TOP_K
from waypost.operators.joins import (
    broadcast_if_few_rows,
    fits_broadcast,
    join_skew_aware,
)
from waypost.operators.ranking import (
    collect_in_rank_order,
    number_rows,
    top_per_group,
    top_rows,
)
from waypost.operators.rating_stats import with_popularity
from waypost.scratch import Scratch
from waypost.workspace import pin, checkpoint_with_count, get_shuffle_partitions

DETAILS = ("place_name", "place_type", "city", "district", "tags")
UNNAMED_PLACE = "Unknown Place"
TAGS_PER_CARD = 4
ENTRIES_PER_TASK = 500_000


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates with a non-null ``place_id`` and a finite score."""
    return candidates.filter(F.col("place_id").isNotNull() & is_finite("score"))


def select_top_candidates(candidates: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return entries for each user's top ``k`` distinct places, breaking ties by ascending ``place_id``."""
    best_scores = (
        filter_valid_candidates(candidates)
        .groupBy("user_id", "place_id")
        .agg(F.max("score").alias("pred_rating"))
    )
    ranked = top_per_group(
        best_scores, ["user_id"], [F.desc("pred_rating"), "place_id"], k
    )
    return ranked.select("user_id", "rank", "place_id", "pred_rating")


def with_details(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Add each place's display columns. Entries whose place is no longer in the catalogue are kept, with nulls."""
    enriched = join_skew_aware(
        entries, places.select("place_id", *DETAILS), "place_id", "left"
    )
    return enriched.select("user_id", "rank", "place_id", *DETAILS, "pred_rating")


def with_details_by_user(
    entries: DataFrame, places: DataFrame, scratch: Scratch
) -> DataFrame:
    """Like ``with_details``, but partitioned by user into partitions small enough to group in memory.

    Lists usually reference a small subset of the catalogue. If that subset can be broadcast, the entries are
    shuffled before the text columns are joined. The partitions subdivide those of a default shuffle by user.
    """
    entries, n_entries = scratch.keep_counted(entries)
    recommended_ids = broadcast_if_few_rows(
        *checkpoint_with_count(entries.select("place_id").distinct())
    )
    place_details = pin(
        places.select("place_id", *DETAILS).join(
            recommended_ids, "place_id", "left_semi"
        )
    )
    n_shuffle_partitions = get_shuffle_partitions(entries.sparkSession)
    n_partitions = n_shuffle_partitions * max(
        1, math.ceil(n_entries / ENTRIES_PER_TASK / n_shuffle_partitions)
    )
    if fits_broadcast(place_details):
        return with_details(entries.repartition(n_partitions, "user_id"), place_details)
    return with_details(entries, place_details).repartition(n_partitions, "user_id")


def number_users(df: DataFrame) -> DataFrame:
    """Return the distinct users in ``df`` with their ``position`` in ascending ``user_id`` order."""
    return number_rows(df.select("user_id").distinct(), ["user_id"], "position").rows


def build_cards(detailed_entries: DataFrame) -> DataFrame:
    """Format entries and their place details as display cards."""
    return detailed_entries.select(
        "user_id",
        "rank",
        "place_id",
        default_if_empty("place_name", UNNAMED_PLACE).alias("title"),
        default_if_empty("city", UNKNOWN).alias("city"),
        "district",
        "place_type",
        two_decimals("pred_rating").alias("score_text"),
        F.array_join(F.slice(tag_list(), 1, TAGS_PER_CARD), " ").alias("card_tags"),
    )


def fill_with_popular(
    travellers: DataFrame,
    entries: DataFrame,
    ratings: DataFrame,
    places: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Pad each traveller's list to ``k`` catalogue places with the most popular in their home district, then overall.

    The three top-``k`` lists always contain enough distinct places, so padding only needs array
    operations on one row per traveller.
    """
    by_popularity = [F.desc("n_ratings"), "place_id"]
    popular = with_popularity(places.select("place_id", "district"), ratings)
    popular = pin(top_per_group(popular, ["district"], by_popularity, k))
    popular_by_district = popular.groupBy(F.col("district").alias("home_district")).agg(
        collect_in_rank_order("place_id").alias("home")
    )
    popular_overall = (
        top_rows(popular, by_popularity, k)
        .agg(collect_in_rank_order("place_id"))
        .scalar()
    )
    personalised = (
        join_skew_aware(entries, places.select("place_id"), "place_id", "left_semi")
        .groupBy("user_id")
        .agg(collect_in_rank_order("place_id").alias("personal"))
    )
    return (
        join_skew_aware(
            travellers, popular_by_district, "home_district", "left", source=travellers
        )
        .join(personalised, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(personal, array()) AS personal",
            "coalesce(home, array()) AS home",
        )
        .withColumn(
            "filled",
            F.slice(
                F.array_distinct(F.concat("personal", "home", popular_overall)), 1, k
            ),
        )
        .selectExpr("*", "posexplode(filled) AS (position, place_id)")
        .selectExpr(
            "user_id",
            "position + 1 AS rank",
            "place_id",
            """CASE WHEN array_contains(personal, place_id) THEN 'personal'
                    WHEN array_contains(home, place_id) THEN 'home'
                    ELSE 'overall' END AS source""",
        )
    )


def compute_ranking_metrics(
    entries: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user's list against the places they liked.

    Entries and likes are unioned and aggregated rather than joined, so partial aggregation reduces
    a hot user's rows before each shuffle.
    """
    likes = ratings.filter(is_like()).selectExpr(
        "user_id", "place_id", "true AS is_liked"
    )
    top_entries = entries.filter(F.col("rank") <= k).select(
        "user_id", "place_id", "rank"
    )
    per_user = (
        top_entries.unionByName(likes, allowMissingColumns=True)
        .groupBy("user_id", "place_id")
        .agg(F.min("rank").alias("rank"), F.max("is_liked").alias("is_liked"))
        .groupBy("user_id")
        .agg(
            F.count("rank").alias("n_listed"),
            F.count("is_liked").alias("n_liked"),
            F.expr("count(rank) FILTER (WHERE is_liked) AS n_hits"),
            F.expr(
                "coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE is_liked), 0) AS gain"
            ),
        )
    )
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    return per_user.filter("n_listed > 0 AND n_liked > 0").select(
        "user_id",
        "n_liked",
        "n_hits",
        (F.col("n_hits") / k).alias(f"precision_at_{k}"),
        (F.col("n_hits") / F.col("n_liked")).alias(f"recall_at_{k}"),
        (
            F.col("gain") / F.element_at(ideal_dcg, F.expr(f"int(least(n_liked, {k}))"))
        ).alias(f"ndcg_at_{k}"),
    )


def compute_coverage(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Compute catalogue coverage and exposure concentration per district and place type."""
    exposure = entries.groupBy("place_id").agg(F.count("*").alias("times_listed"))
    return (
        places.join(exposure, "place_id", "left")
        .groupBy("district", "place_type")
        .agg(
            F.expr("count(*) AS n_places"),
            F.expr("count(times_listed) AS n_recommended"),
            F.expr("count(times_listed) / count(*) AS coverage"),
            F.expr("coalesce(sum(times_listed), 0) AS n_entries"),
            F.expr("coalesce(max(times_listed), 0) AS max_entries"),
        )
    )
