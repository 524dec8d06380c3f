"""Traveller and rating queries: synthetic data, affinity scores, rankings and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import affinity, rating_stats, sampling
from waypost.plans.outputs import Outputs
from waypost.queries import sql_parts as sql
from waypost.sources.tables import read_table, read_tables


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write deterministic synthetic users, 300 per full or partial block of 1,500 places."""
    places = read_table(spark, data_dir, "places")
    users = Outputs.fresh(spark, "stand-in-users").users
    users.replace(
        sampling.sample_users(
            places, sampling.DEFAULT_SAMPLING_SETTINGS.n_users(places.count())
        )
    )
    return users.read()


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write deterministic synthetic ratings biased towards each traveller's preferences."""
    travellers, places = read_tables(spark, data_dir, "travellers", "places")
    user_choices = sampling.choices(travellers, "user_id")
    place_choices = sampling.choices(
        places.select("place_id", *affinity.TRAITS), "place_id"
    )
    ratings = Outputs.fresh(spark, "stand-in-ratings").ratings
    ratings.replace(sampling.sample_ratings(user_choices, place_choices))
    return ratings.read()


def affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each rated place matches the user's stated preferences, from 1 to 7."""
    return affinity.affinity_scores(
        *read_tables(spark, data_dir, "ratings", "travellers", "places")
    )


AFFINITY_SCORES_SQL = f"""
SELECT DISTINCT user_id, place_id, {sql.WEIGHT} AS weight
FROM ratings JOIN travellers USING (user_id) JOIN places USING (place_id)
"""


def rating_by_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by affinity score to check whether better-matching places are rated higher."""
    return affinity.rating_by_affinity(
        *read_tables(spark, data_dir, "ratings", "travellers", "places")
    )


RATING_BY_AFFINITY_SQL = f"""
SELECT {sql.WEIGHT} AS weight, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM {sql.VALID_RATINGS} JOIN travellers USING (user_id) JOIN places USING (place_id) GROUP BY 1
"""


def affinity_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten places per traveller using only stated preferences, so no rating history is needed."""
    return affinity.top_places_by_affinity(
        *read_tables(spark, data_dir, "travellers", "places")
    )


AFFINITY_TOP_PLACES_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, place_id)::INT AS rank, place_id, weight
FROM (SELECT user_id, place_id, {sql.WEIGHT} AS weight FROM travellers, places) QUALIFY rank <= 10
"""


def traveller_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each traveller's stated preferences with their rating history."""
    return affinity.taste_profiles(
        *read_tables(spark, data_dir, "travellers", "ratings", "places")
    )


TRAVELLER_TASTE_PROFILE_SQL = f"""
WITH used AS (
    SELECT * FROM {sql.VALID_RATINGS} JOIN travellers USING (user_id) JOIN places USING (place_id)
), figures AS (
    SELECT user_id, count(*) AS n, avg(rating) AS mean_rating,
           avg({sql.IS_PREFERRED}::INT) AS preferred_share, avg({sql.IS_AT_HOME}::INT) AS home_share
    FROM used GROUP BY user_id
), favourites AS (
    SELECT user_id, place_type AS top_type FROM used WHERE place_type IS NOT NULL GROUP BY user_id, place_type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, place_type) = 1
)
SELECT user_id, coalesce(n, 0) AS n_ratings, mean_rating, top_type, preferred_share, home_share
FROM travellers LEFT JOIN figures USING (user_id) LEFT JOIN favourites USING (user_id)
"""


def best_rated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top ten places by mean rating, among those with at least five ratings."""
    return rating_stats.rank_best_rated(
        *read_tables(spark, data_dir, "ratings", "places")
    )


BEST_RATED_PLACES_SQL = f"""
SELECT district,
       row_number() OVER (PARTITION BY district ORDER BY mean_rating DESC, n_ratings DESC, place_id)::INT AS rank,
       place_id, place_name, n_ratings, mean_rating
FROM (SELECT place_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {sql.VALID_RATINGS} GROUP BY 1)
JOIN places USING (place_id)
WHERE n_ratings >= 5 QUALIFY rank <= 10
"""


def district_visitor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by home district and destination district."""
    return rating_stats.visitor_flows(
        *read_tables(spark, data_dir, "ratings", "travellers", "places")
    )


DISTRICT_VISITOR_FLOWS_SQL = f"""
SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY home_district) AS share_of_home
FROM (
    SELECT coalesce(home_district, 'Unknown') AS home_district, district, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM {sql.VALID_RATINGS} JOIN travellers USING (user_id) JOIN places USING (place_id) GROUP BY 1, 2
)
"""


def approx_raters_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated places in each district."""
    return rating_stats.estimate_raters(
        *read_tables(spark, data_dir, "ratings", "places")
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per place for each type, to measure sparsity."""
    return rating_stats.estimate_popularity_quantiles(
        *read_tables(spark, data_dir, "places", "ratings")
    )


def approx_most_rated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that account for at least one in 2,000 ratings, with approximate counts."""
    return rating_stats.estimate_most_rated(read_table(spark, data_dir, "ratings"))
