"""Backfills for the streaming jobs. Each replays a stored table in micro-batches and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.queries import sql_parts as sql
from waypost.sources.feeds import replay_table
from waypost.sources.tables import read_table
from waypost.streaming.listings import DistinctListings, OpenListingCounts
from waypost.streaming.ratings import (
    DailyDistrictRatings,
    DistinctRatings,
    PlaceRatingStats,
    TrendingPlaces,
)
from waypost.workspace import make_temp_path


def stream_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry's exports as they arrive and maintain deduplicated listings with their cities."""
    job = DistinctListings(spark, make_temp_path(spark, "distinct-listings"))
    return job.catch_up(replay_table(spark, data_dir, "place_files"))


STREAM_PLACE_FILES_SQL = f"""
SELECT place_name, address, {sql.city("address")} AS city, n_records, first_file_id
FROM (
    SELECT place_name, address, count(*) AS n_records, min(file_id) AS first_file_id
    FROM {sql.clean_listings_sql(sql.VALID_RECORDS)} GROUP BY 1, 2
)
"""


def stream_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of open listings per district and type from the registry's change feed."""
    job = OpenListingCounts(spark, make_temp_path(spark, "open-listings"))
    return job.catch_up(replay_table(spark, data_dir, "place_updates"))


STREAM_LISTING_COUNTS_SQL = f"""
SELECT district, place_type, count(*) AS n_listings, count(*) FILTER (grade = 'A') AS grade_a_count
FROM {sql.LATEST_UPDATES} WHERE is_closed IS NOT TRUE GROUP BY 1, 2
"""


def stream_rating_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings stream, dropping invalid and late ratings."""
    job = DistinctRatings(spark, make_temp_path(spark, "distinct-ratings"))
    return job.catch_up(replay_table(spark, data_dir, "ratings"))


STREAM_RATING_DEDUPE_SQL = f"""
SELECT DISTINCT user_id, place_id, rating, rated_at FROM {sql.VALID_RATINGS} WHERE {sql.IS_TIMELY}
"""


def stream_daily_district_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily rating counts and means per district, counting late arrivals separately."""
    job = DailyDistrictRatings(
        spark,
        make_temp_path(spark, "daily-ratings"),
        read_table(spark, data_dir, "places"),
    )
    return job.catch_up(replay_table(spark, data_dir, "ratings"))


STREAM_DAILY_DISTRICT_RATINGS_SQL = f"""
SELECT rated_at::DATE AS rated_on, coalesce(district, 'Unknown') AS district,
       count(*) FILTER ({sql.IS_TIMELY}) AS n_ratings, avg(rating) FILTER ({sql.IS_TIMELY}) AS mean_rating,
       count(*) - n_ratings AS n_late
FROM {sql.VALID_RATINGS} LEFT JOIN places USING (place_id) WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""


def stream_place_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each place's running rating count, mean rating and latest rating timestamp."""
    job = PlaceRatingStats(spark, make_temp_path(spark, "place-stats"))
    return job.catch_up(replay_table(spark, data_dir, "ratings"))


STREAM_PLACE_RATING_STATS_SQL = f"""
SELECT place_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM {sql.VALID_RATINGS} GROUP BY place_id
"""


def stream_trending_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten places by rating count for each seven-day sliding window."""
    job = TrendingPlaces(spark, make_temp_path(spark, "trending"))
    return job.catch_up(replay_table(spark, data_dir, "ratings"))


STREAM_TRENDING_PLACES_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, place_id)::INT AS rank,
       place_id, count(*) AS n_ratings
FROM (
    SELECT place_id, rated_at::DATE - unnest(range(7))::INT AS window_start
    FROM {sql.VALID_RATINGS} WHERE {sql.IS_TIMELY}
) GROUP BY window_start, place_id QUALIFY rank <= 10
"""
