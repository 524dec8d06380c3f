"""End-to-end queries for each of the three pipeline stages and for the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import prepare, recommend, refresh, report
from waypost.plans.outputs import Outputs
from waypost.queries import sql_parts as sql
from waypost.sources.tables import get_table_path


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean catalogue with place IDs from the registry's CSV exports, plus synthetic users and ratings."""
    outputs = Outputs.fresh(spark, "preparation")
    prepare.prepare_data(get_table_path(data_dir, "place_files"), outputs)
    return outputs.places.read()


PREPARE_DATA_SQL = f"""
SELECT row_number() OVER (ORDER BY place_name NULLS FIRST, address NULLS FIRST) AS place_id,
       * EXCLUDE (file_id, n_copies), {sql.city("address")} AS city, {sql.standard_tags_sql()} AS tags
FROM {sql.dedupe_listings_sql(sql.clean_listings_sql(sql.VALID_RECORDS))}
"""


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all catalogue analytics as one JSON document, and return its counts as flat rows."""
    outputs = Outputs.fresh(spark, "analytics")
    report.write_analytics_report(get_table_path(data_dir, "places"), outputs)
    return outputs.analytics.entries()


ANALYTICS_REPORT_SQL = f"""
SELECT 'n_places' AS section, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, count(*) AS n,
       NULL::BIGINT AS grade_a_count
FROM places
UNION ALL SELECT 'type_distribution', place_type, NULL, count(*), NULL FROM places GROUP BY place_type
UNION ALL SELECT 'grade_distribution', grade, NULL, count(*), NULL FROM places GROUP BY grade
UNION ALL SELECT 'grade_by_type', place_type, grade, count(*), NULL FROM places GROUP BY place_type, grade
UNION ALL SELECT 'district_distribution', district, NULL, n_places, NULL
          FROM {sql.ranked_counts_sql("places", "district")} WHERE rank <= 15
UNION ALL SELECT 'tag_frequency', tag, NULL, n_uses, NULL
          FROM {sql.ranked_counts_sql(sql.TAG_OCCURRENCES, "tag", "n_uses")} WHERE rank <= 15
UNION ALL SELECT 'district_summary', district, dominant_type, total, grade_a_count FROM {sql.district_totals_sql("places")}
"""


def recommend_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ratings and publish each user's top ten recommendations with place details."""
    outputs = Outputs.fresh(spark, "recommendation")
    recommend.recommend_places(
        get_table_path(data_dir, "ratings"), get_table_path(data_dir, "places"), outputs
    )
    return outputs.recommendations.entries()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the registry's exports and return record counts for the five outputs."""
    outputs = Outputs.fresh(spark, "refresh")
    refresh.full_refresh(get_table_path(data_dir, "place_files"), outputs)
    return refresh.reconcile(outputs)


FULL_REFRESH_SQL = f"""
WITH size AS (
    SELECT count(*) AS n, ceil(count(*) / 1500)::BIGINT AS units
    FROM (SELECT DISTINCT place_name, address FROM {sql.clean_listings_sql(sql.VALID_RECORDS)})
)
SELECT unnest(['places', 'users', 'ratings', 'analytics', 'recommendations']) AS artefact,
       unnest([n, 300 * units, 5000 * units, n, 300 * units]) AS n_records
FROM size
"""
