"""Catalogue queries: distributions, summaries and dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import analytics
from waypost.queries import sql_parts as sql
from waypost.sources.tables import read_table, read_tables


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places by type, ranked by descending count."""
    return analytics.distribution(read_table(spark, data_dir, "places"), "place_type")


TYPE_DISTRIBUTION_SQL = f"SELECT * FROM {sql.ranked_counts_sql('places', 'place_type')}"


def district_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fifteen districts with the most places."""
    return analytics.distribution(
        read_table(spark, data_dir, "places"), "district", analytics.TOP_DISTRICTS
    )


DISTRICT_DISTRIBUTION_SQL = (
    f"SELECT * FROM {sql.ranked_counts_sql('places', 'district')} WHERE rank <= 15"
)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places by inspection grade, ranked by descending count."""
    return analytics.distribution(read_table(spark, data_dir, "places"), "grade")


GRADE_DISTRIBUTION_SQL = f"SELECT * FROM {sql.ranked_counts_sql('places', 'grade')}"


def grade_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade distribution for each place type."""
    return analytics.grade_by_type(read_table(spark, data_dir, "places"))


GRADE_BY_TYPE_SQL = """
SELECT place_type, grade, count(*) AS n_places,
       row_number() OVER (PARTITION BY place_type ORDER BY count(*) DESC, grade)::INT AS rank
FROM places GROUP BY place_type, grade
"""


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fifteen most frequent tags."""
    return analytics.tag_frequency(read_table(spark, data_dir, "places"))


TAG_FREQUENCY_SQL = f"SELECT * FROM {sql.ranked_counts_sql(sql.TAG_OCCURRENCES, 'tag', 'n_uses')} WHERE rank <= 15"


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's place count, dominant type and grade-A count."""
    return analytics.district_summary(read_table(spark, data_dir, "places"))


DISTRICT_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total DESC, district)::INT AS rank FROM {sql.district_totals_sql("places")}
"""


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct districts and place types in sorted order, for use as user profile options."""
    return analytics.distinct_values(
        read_table(spark, data_dir, "places"), ["district", "place_type"]
    )


DISTINCT_DOMAINS_SQL = """
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS position
FROM (SELECT 'district' AS field, district AS value FROM places UNION SELECT 'place_type', place_type FROM places)
WHERE value IS NOT NULL
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: place count, district count and most common type."""
    return analytics.dashboard_kpis(read_table(spark, data_dir, "places"))


DASHBOARD_KPIS_SQL = f"""
WITH top AS (SELECT * FROM {sql.ranked_counts_sql("places", "place_type")} WHERE rank = 1)
SELECT count(*) AS n_places, count(DISTINCT district) AS n_districts, (SELECT place_type FROM top) AS top_type,
       coalesce((SELECT n_places FROM top), 0) AS top_type_places
FROM places
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for the top six types, top eight tags and top fifteen districts."""
    return analytics.chart_series(read_table(spark, data_dir, "places"))


CHART_SERIES_SQL = f"""
SELECT 'types' AS chart, rank, place_type AS label, n
FROM {sql.ranked_counts_sql("places", "place_type", "n")} WHERE rank <= 6
UNION ALL SELECT 'tags', rank, tag, n FROM {sql.ranked_counts_sql(sql.TAG_OCCURRENCES, "tag", "n")} WHERE rank <= 8
UNION ALL SELECT 'districts', rank, district, n FROM {sql.ranked_counts_sql("places", "district", "n")} WHERE rank <= 15
"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up place counts and grade-A share by division, district and province, with a grand total."""
    return analytics.area_rollup(*read_tables(spark, data_dir, "places", "districts"))


AREA_ROLLUP_SQL = """
SELECT CASE grouping(province, district, division)
           WHEN 0 THEN 'division' WHEN 1 THEN 'district' WHEN 3 THEN 'province' ELSE 'all' END AS level,
       province, district, division, count(*) AS n_places, count(*) FILTER (grade = 'A') AS grade_a_count,
       grade_a_count / n_places AS grade_a_share
FROM (SELECT * REPLACE (coalesce(province, 'Unknown') AS province) FROM places LEFT JOIN districts USING (district))
GROUP BY ROLLUP (province, district, division) HAVING n_places > 0
"""


def district_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's eight most frequent tags and their lift relative to the whole catalogue."""
    return analytics.district_top_tags(read_table(spark, data_dir, "places"))


DISTRICT_TOP_TAGS_SQL = f"""
WITH carriers AS (
    SELECT district, tag, count(*) AS n_places, sum(count(*)) OVER (PARTITION BY tag) AS with_tag,
           row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, tag)::INT AS rank
    FROM {sql.PLACE_TAGS} GROUP BY district, tag
)
SELECT district, rank, tag, n_places, n_places / total AS share,
       share / (with_tag / (SELECT count(*) FROM places)) AS lift
FROM carriers JOIN (SELECT district, count(*) AS total FROM places GROUP BY 1) USING (district)
WHERE rank <= 8
"""
