"""Rating statistics: top-rated places, visitor flows and approximate aggregates for very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.listings import UNKNOWN
from waypost.functions.ratings import truncate_to_day, is_valid
from waypost.operators.frequent import find_frequent_values
from waypost.operators.joins import join_skew_aware
from waypost.operators.ranking import top_per_group
from waypost.schemas import RATING_VALUES_SCHEMA

BEST_PER_DISTRICT = 10
MIN_RATINGS = 5
# Means are compared at this precision so that floating-point summation order cannot affect ties.
MEAN_DECIMALS = 12

# 2**14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
DISTINCT_SKETCH_BITS = 14
PERCENTILES = (10, 50, 90, 99)
QUANTILE_ACCURACY = 2_000
HEAVY_HITTER_SHARE = 1 / 2_000


def join_ratings_to_places(
    ratings: DataFrame, places: DataFrame, *place_cols: str
) -> DataFrame:
    """Inner join valid ratings to the catalogue, adding ``place_cols``."""
    valid_ratings = ratings.filter(is_valid()).select(*RATING_VALUES_SCHEMA.names)
    return join_skew_aware(
        valid_ratings,
        places.select("place_id", *place_cols),
        "place_id",
        source=ratings,
    )


def place_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per place. Aggregating removes the skew from hot places."""
    return (
        ratings.filter(is_valid())
        .groupBy("place_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def with_popularity(places: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each place's ``n_ratings``, or 0 if it has none."""
    return places.join(
        place_stats(ratings).drop("mean_rating"), "place_id", "left"
    ).fillna({"n_ratings": 0})


def rank_best_rated(
    ratings: DataFrame,
    places: DataFrame,
    k: int = BEST_PER_DISTRICT,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each district's top ``k`` places by mean rating, among those with at least ``min_ratings`` ratings."""
    eligible = (
        place_stats(ratings)
        .filter(F.col("n_ratings") >= min_ratings)
        .join(places, "place_id")
    )
    order_by = [
        F.round("mean_rating", MEAN_DECIMALS).desc(),
        F.desc("n_ratings"),
        "place_id",
    ]
    ranked = top_per_group(eligible, ["district"], order_by, k)
    return ranked.select(
        "district", "rank", "place_id", "place_name", "n_ratings", "mean_rating"
    )


def visitor_flows(
    ratings: DataFrame, travellers: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the rating count, user count and mean rating for each pair of home and visited district.

    Pre-aggregating to one row per user and district avoids a distinct count of users.
    """
    visits = (
        join_ratings_to_places(ratings, places, "district")
        .groupBy("user_id", "district")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(travellers.fillna({"home_district": UNKNOWN}), "user_id")
    )
    flows = visits.groupBy("home_district", "district").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    home_district_total = F.sum("n_ratings").over(Window.partitionBy("home_district"))
    return flows.withColumn("share_of_home", F.col("n_ratings") / home_district_total)


def count_daily_arrivals(history: DataFrame) -> DataFrame:
    """Count ratings, late arrivals (received on a later day) and distinct users per ``rated_on`` date."""
    return history.groupBy("rated_on").agg(
        F.count("*").alias("n_ratings"),
        F.count_if(truncate_to_day("received_at") > F.col("rated_on")).alias("n_late"),
        F.count_distinct("user_id").alias("n_users"),
    )


def estimate_raters(ratings: DataFrame, places: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct raters per district. Only small HyperLogLog sketches are shuffled."""
    approx_users = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS)
    )
    return (
        join_ratings_to_places(ratings, places, "district")
        .groupBy("district")
        .agg(F.count("*").alias("n_ratings"), approx_users.alias("approx_users"))
    )


def estimate_popularity_quantiles(
    places: DataFrame, ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the number of ratings per place, for each place type."""
    quantiles = F.percentile_approx(
        "n_ratings", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        with_popularity(places, ratings)
        .groupBy("place_type")
        .agg(F.count("*").alias("n_places"), quantiles.alias("quantiles"))
        .select("*", F.explode(by_percentile).alias("percentile", "approx_ratings"))
        .select("place_type", "percentile", "n_places", "approx_ratings")
    )


def estimate_most_rated(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy hitters: every place with at least ``min_share`` of valid ratings, and none with under half that."""
    frequent = find_frequent_values(ratings.filter(is_valid()), "place_id", min_share)
    return frequent.select("place_id", F.col("estimate").alias("approx_ratings"))
