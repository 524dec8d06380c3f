"""Queries for ingestion, export, validation and merging changes into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import repair
from waypost.operators.rating_stats import count_daily_arrivals
from waypost.operators.validation import count_daily_statuses
from waypost.plans import history, ingest, merge, quality
from waypost.plans.outputs import Outputs
from waypost.queries import sql_parts as sql
from waypost.schemas import LISTING_COLUMNS, PLACES_SCHEMA
from waypost.sources.feeds import iter_monthly_batches
from waypost.sources.tables import (
    read_validated,
    read_table,
    read_tables,
    get_table_path,
)


def ingest_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry's quoted, multi-line CSV exports, returning valid records and quarantining the rest."""
    outputs = Outputs.fresh(spark, "place-ingest")
    ingest.ingest_place_files(get_table_path(data_dir, "place_files"), outputs)
    return outputs.listings.accepted().select("file_id", *LISTING_COLUMNS)


INGEST_PLACE_FILES_SQL = f"SELECT * FROM {sql.VALID_RECORDS}"


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating CSVs with an explicit schema, marking each line ``ok``, ``off_scale`` or ``malformed``."""
    outputs = Outputs.fresh(spark, "rating-ingest")
    ingest.ingest_rating_files(get_table_path(data_dir, "rating_files"), outputs)
    return outputs.ingested_ratings.read().drop("line", "outcome")


INGEST_RATING_FILES_SQL = r"""
WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM rating_files
), fields AS (
    SELECT file_id, CASE WHEN regexp_full_match(line, '[0-9]+,[0-9]+,-?[0-9]+(\.[0-9]+)?')
                          AND try_cast(split_part(line, ',', 1) AS BIGINT) IS NOT NULL
                          AND try_cast(split_part(line, ',', 2) AS BIGINT) IS NOT NULL
                         THEN string_split(line, ',') END AS f
    FROM lines WHERE line <> ''
)
SELECT file_id,
       CASE WHEN f IS NULL THEN 'malformed' WHEN f[3]::DOUBLE BETWEEN 1 AND 5 THEN 'ok' ELSE 'off_scale' END AS status,
       f[1]::BIGINT AS user_id, f[2]::BIGINT AS place_id, f[3]::DOUBLE AS rating
FROM fields
"""


def export_places_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalogue through CSV. Values are preserved, except that empty strings become null."""
    export = Outputs.fresh(spark, "csv-export").places_csv
    export.replace(read_table(spark, data_dir, "places"))
    return export.read()


EXPORT_PLACES_CSV_SQL = (
    "SELECT place_id, nullif(COLUMNS(* EXCLUDE (place_id)), '') FROM places"
)


def export_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip user profiles through CSV. Values are preserved, except that empty strings become null."""
    export = Outputs.fresh(spark, "csv-export").users_csv
    export.replace(read_table(spark, data_dir, "travellers"))
    return export.read()


EXPORT_USERS_CSV_SQL = (
    "SELECT user_id, nullif(COLUMNS(* EXCLUDE (user_id)), '') FROM travellers"
)


def export_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export (user, place, rating) rows to CSV for model training and read them back with an explicit schema."""
    export = Outputs.fresh(spark, "csv-export").ratings_csv
    export.replace(read_table(spark, data_dir, "ratings"))
    return export.read()


EXPORT_RATINGS_CSV_SQL = "SELECT user_id, place_id, rating FROM ratings"


def validate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places with missing fields, invalid grades, unrecognised districts or duplicate listings."""
    outputs = Outputs.fresh(spark, "place-validation")
    places = read_validated(spark, get_table_path(data_dir, "places"), PLACES_SCHEMA)
    quality.validate_places(places, read_table(spark, data_dir, "districts"), outputs)
    return outputs.place_problems.read()


VALIDATE_PLACES_SQL = """
SELECT place_id, 'missing_name' AS problem FROM places WHERE coalesce(trim(place_name, ' '), '') = ''
UNION ALL SELECT place_id, 'missing_type' FROM places WHERE coalesce(trim(place_type, ' '), '') = ''
UNION ALL SELECT place_id, 'missing_address' FROM places WHERE coalesce(trim(address, ' '), '') = ''
UNION ALL SELECT place_id, 'bad_grade' FROM places WHERE grade NOT IN ('A', 'B', 'C', 'Unrated')
UNION ALL SELECT place_id, 'bad_district' FROM places ANTI JOIN districts USING (district) WHERE district <> 'Unknown'
UNION ALL SELECT place_id, 'repeated_listing' FROM places QUALIFY count(*) OVER (PARTITION BY place_name, address) > 1
"""


def suggest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official district for each place that lacks one, based on other places in the same area."""
    return repair.suggest_districts(
        *read_tables(spark, data_dir, "places", "districts")
    )


SUGGEST_DISTRICTS_SQL = """
WITH areas AS (
    SELECT place_id, district, unnest(['city', 'division', 'local_authority']) AS clue,
           unnest([city, division, local_authority]) AS area
    FROM places
), votes AS (
    SELECT clue, area, district AS suggested_district,
           (sum(count(*)) OVER (PARTITION BY clue, area))::BIGINT AS n_witnesses, count(*) / n_witnesses AS agreement
    FROM areas JOIN districts USING (district) WHERE area NOT IN ('', 'Unknown') GROUP BY clue, area, district
)
SELECT place_id, district, suggested_district, votes.clue, n_witnesses, agreement
FROM areas ANTI JOIN districts USING (district) LEFT JOIN votes ON areas.clue = votes.clue AND areas.area = votes.area
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY agreement DESC NULLS LAST, n_witnesses DESC, votes.clue, suggested_district
) = 1
"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ratings for missing IDs, invalid values and unknown users or places, and count each status by day."""
    outputs = Outputs.fresh(spark, "rating-validation")
    ratings, travellers, places = read_tables(
        spark, data_dir, "ratings", "travellers", "places"
    )
    quality.validate_ratings(ratings, travellers, places, outputs)
    return count_daily_statuses(outputs.screened_ratings.read())


VALIDATE_RATINGS_SQL = """
SELECT received_at::DATE AS received_on,
       CASE WHEN user_id IS NULL OR place_id IS NULL THEN 'missing_id'
            WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN user_id NOT IN (SELECT user_id FROM travellers) THEN 'unknown_user'
            WHEN place_id NOT IN (SELECT place_id FROM places) THEN 'unknown_place'
            ELSE 'ok' END AS status,
       count(*) AS n_ratings
FROM ratings GROUP BY 1, 2
"""


def upsert_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the registry's change feed into a copy of the catalogue, preserving existing place IDs."""
    outputs = Outputs.fresh(spark, "place-merge")
    outputs.places.replace(read_table(spark, data_dir, "places"))
    merge.merge_place_updates(read_table(spark, data_dir, "place_updates"), outputs)
    return outputs.places.read().select("place_id", *LISTING_COLUMNS)


UPSERT_PLACES_SQL = f"""
WITH winners AS (SELECT *, [place_name, address] AS listing FROM {sql.LATEST_UPDATES}),
     stored AS (SELECT *, [place_name, address] AS listing FROM places)
SELECT place_id, {", ".join(LISTING_COLUMNS)} FROM stored ANTI JOIN winners USING (listing)
UNION ALL
SELECT place_id, {", ".join(f"winners.{name}" for name in LISTING_COLUMNS)}
FROM stored JOIN winners USING (listing) WHERE is_closed IS NOT TRUE
UNION ALL
SELECT (SELECT coalesce(max(place_id), 0) FROM places)
       + row_number() OVER (ORDER BY place_name NULLS FIRST, address NULLS FIRST), {", ".join(LISTING_COLUMNS)}
FROM winners ANTI JOIN stored USING (listing) WHERE is_closed IS NOT TRUE
"""


def refresh_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored district summary from the registry's updates and report the change in each total."""
    outputs = Outputs.fresh(spark, "summary-refresh")
    outputs.places.replace(read_table(spark, data_dir, "places"))
    merge.refresh_district_summary(outputs)
    merge.merge_place_updates(read_table(spark, data_dir, "place_updates"), outputs)
    return merge.refresh_district_summary(outputs)


REFRESH_DISTRICT_SUMMARY_SQL = f"""
WITH merged AS ({UPSERT_PLACES_SQL})
SELECT district, coalesce(total, 0) AS total, dominant_type, coalesce(grade_a_count, 0) AS grade_a_count,
       coalesce(total, 0) - coalesce(earlier_total, 0) AS total_change
FROM {sql.district_totals_sql("merged")}
FULL JOIN (SELECT district, count(*) AS earlier_total FROM places GROUP BY 1) USING (district)
"""


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each listing from the change feed, with rating statistics per version."""
    outputs = Outputs.fresh(spark, "place-history")
    history.write_place_history(
        *read_tables(spark, data_dir, "places", "place_updates", "ratings"), outputs
    )
    return outputs.place_history.read()


PLACE_HISTORY_SQL = f"""
WITH updates AS (
    SELECT [place_name, address] AS listing, place_type, grade, district, coalesce(is_closed, false) AS is_closed,
           changed_at AS valid_from
    FROM {sql.clean_listings_sql("place_updates")}
    QUALIFY row_number() OVER (PARTITION BY place_name, address, changed_at ORDER BY update_id DESC) = 1
), stored AS (SELECT *, [place_name, address] AS listing FROM places), states AS (
    SELECT place_id, updates.* FROM updates LEFT JOIN stored USING (listing)
    UNION ALL SELECT place_id, listing, place_type, grade, district, false, NULL FROM stored
), starts AS (
    SELECT *, [place_type, grade, district, is_closed::VARCHAR] AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY place_id, listing ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT place_id, listing[1] AS place_name, listing[2] AS address, (row_number() OVER history)::INT AS version,
           place_type, grade, district, is_closed, valid_from, lead(valid_from) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY place_id, listing ORDER BY valid_from NULLS FIRST)
)
SELECT versions.*, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM versions LEFT JOIN {sql.VALID_RATINGS} rated ON rated.place_id = versions.place_id
     AND rated_at >= coalesce(valid_from, '-infinity') AND rated_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches in sequence, keeping the latest rating per user and place."""
    outputs = Outputs.fresh(spark, "current-ratings")
    for month, batch in iter_monthly_batches(read_table(spark, data_dir, "ratings")):
        merge.merge_current_ratings(batch, month, outputs)
    return outputs.current_ratings.read_or_empty()


UPSERT_CURRENT_RATINGS_SQL = f"""
SELECT user_id, place_id, rating, rated_at FROM {sql.VALID_RATINGS} WHERE rated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, place_id ORDER BY rated_at DESC, rating DESC) = 1
"""


def load_ratings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly batches into a history table partitioned by rating date and return daily counts."""
    outputs = Outputs.fresh(spark, "rating-history")
    for month, batch in iter_monthly_batches(read_table(spark, data_dir, "ratings")):
        merge.load_rating_history(batch, month, outputs)
    return count_daily_arrivals(outputs.rating_history.read())


LOAD_RATINGS_BY_DAY_SQL = """
SELECT rated_at::DATE AS rated_on, count(*) AS n_ratings,
       count(*) FILTER (received_at::DATE > rated_at::DATE) AS n_late, count(DISTINCT user_id) AS n_users
FROM ratings GROUP BY 1
"""
