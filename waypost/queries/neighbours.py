"""Queries for place similarity and tag-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import content, similarity
from waypost.queries import sql_parts as sql
from waypost.sources.tables import read_table, read_tables


def similar_places_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place, find the ten most similar places by rater overlap."""
    return similarity.find_similar_by_raters(read_table(spark, data_dir, "ratings"))


SIMILAR_PLACES_BY_RATINGS_SQL = f"""
SELECT place_id,
       row_number() OVER (PARTITION BY place_id ORDER BY round(similarity, 9) DESC, other_place_id)::INT AS rank,
       other_place_id, n_shared, similarity
FROM {sql.RATER_OVERLAPS} QUALIFY rank <= 10
"""


def similar_places_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place, find the top ten places in the same district by Jaccard similarity of tags."""
    return similarity.find_similar_by_tags(read_table(spark, data_dir, "places"))


SIMILAR_PLACES_BY_TAGS_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY place_id) AS n FROM {sql.PLACE_TAGS}), pairs AS (
    SELECT a.place_id, b.place_id AS other_place_id, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM tagged a JOIN tagged b ON a.district = b.district AND a.tag = b.tag AND a.place_id <> b.place_id
    GROUP BY a.place_id, b.place_id, a.n, b.n
)
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY similarity DESC, other_place_id)::INT AS rank,
       other_place_id, similarity
FROM pairs QUALIFY rank <= 10
"""


def recommend_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend home-district places a traveller has not rated that share tags with places they liked."""
    return content.recommend_by_tags(
        *read_tables(spark, data_dir, "travellers", "ratings", "places")
    )


RECOMMEND_BY_TAGS_SQL = f"""
WITH tastes AS (
    SELECT user_id, home_district AS district, tag, count(DISTINCT place_id) AS weight
    FROM ratings JOIN travellers USING (user_id) JOIN {sql.PLACE_TAGS} USING (place_id)
    WHERE rating BETWEEN 4 AND 5 GROUP BY 1, 2, 3
), scores AS (
    SELECT user_id, place_id, sum(weight)::BIGINT AS score
    FROM tastes JOIN {sql.PLACE_TAGS} USING (district, tag) GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, place_id)::INT AS rank, place_id, score
FROM scores ANTI JOIN {sql.VALID_RATINGS} USING (user_id, place_id) QUALIFY rank <= 10
"""
