"""Queries for the individual cleaning steps that turn raw listings into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.listings import extract_city, tags_of
from waypost.operators import cleaning, linking
from waypost.operators.tagging import tag_by_rules
from waypost.queries import sql_parts as sql
from waypost.schemas import LISTING_KEY
from waypost.sources.tables import read_table


def clean_place_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw listing fields and fill null districts and grades with defaults."""
    return cleaning.clean_fields(read_table(spark, data_dir, "raw_places"))


CLEAN_PLACE_FIELDS_SQL = f"SELECT * FROM {sql.clean_listings_sql('raw_places')}"


def derive_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a title-cased city from the end of each free-text address."""
    return read_table(spark, data_dir, "raw_places").select(
        "address", extract_city("address").alias("city")
    )


DERIVE_CITY_SQL = f"SELECT address, {sql.city('address')} AS city FROM raw_places"


def derive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw listing's tags from its type slug and the twelve standard keyword rules."""
    listings = cleaning.trim_fields(read_table(spark, data_dir, "raw_places"))
    return listings.select(
        "place_name", "place_type", tags_of("place_name", "place_type").alias("tags")
    )


DERIVE_TAGS_SQL = f"SELECT place_name, place_type, {sql.standard_tags_sql()} AS tags FROM {sql.clean_listings_sql('raw_places')}"


def tag_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag places using the editor-maintained keyword table, counting matching rules per place and tag."""
    return tag_by_rules(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "tag_rules")
    )


TAG_BY_RULE_TABLE_SQL = f"""
SELECT place_id, tag, count(*) AS n_rules
FROM places JOIN tag_rules ON CASE WHEN keyword <> '' AND contains({sql.LISTING_TEXT}, lower(keyword))
                                   THEN {sql.whole_word_match_sql(sql.LISTING_TEXT, "regexp_escape(lower(keyword))")} END
GROUP BY place_id, tag
"""


def dedupe_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by name and address, deterministically keeping the most complete row."""
    return cleaning.dedupe(
        cleaning.clean_fields(read_table(spark, data_dir, "raw_places"))
    )


DEDUPE_PLACES_SQL = (
    f"SELECT * FROM {sql.dedupe_listings_sql(sql.clean_listings_sql('raw_places'))}"
)


def assign_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs starting at 1 to distinct listings, ordered by name and address."""
    listings = (
        cleaning.trim_fields(read_table(spark, data_dir, "raw_places"))
        .select(*LISTING_KEY)
        .distinct()
    )
    return cleaning.assign_place_ids(listings).rows.select("place_id", *LISTING_KEY)


ASSIGN_PLACE_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY place_name NULLS FIRST, address NULLS FIRST) AS place_id, place_name, address
FROM (SELECT DISTINCT place_name, address FROM {sql.clean_listings_sql("raw_places")})
"""


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, cleaned rows, dropped duplicates and rows filled with defaults."""
    return cleaning.compute_cleaning_counts(read_table(spark, data_dir, "raw_places"))


CLEANING_COUNTS_SQL = """
SELECT count(*) AS n_raw, count(DISTINCT [trim(place_name, ' '), trim(address, ' ')]) AS n_clean,
       n_raw - n_clean AS n_dropped,
       count(*) FILTER (district IS NULL) AS n_no_district, count(*) FILTER (grade IS NULL) AS n_no_grade
FROM raw_places
"""


def listing_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that exact matching misses because of case, spacing or punctuation."""
    return linking.find_spelling_variants(read_table(spark, data_dir, "raw_places"))


LISTING_SPELLING_VARIANTS_SQL = r"""
SELECT regexp_replace(lower(place_name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key,
       regexp_replace(lower(address), '[^\p{L}\p{Nd}]', '', 'g') AS address_key,
       count(DISTINCT [trim(place_name, ' '), trim(address, ' ')]) AS n_spellings, count(*) AS n_rows
FROM raw_places WHERE name_key <> '' AND address_key <> ''
GROUP BY 1, 2 HAVING n_spellings > 1
"""


def link_same_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings of the same business by fuzzy matching, keeping branches of a chain separate."""
    return linking.link_businesses(read_table(spark, data_dir, "raw_places"))
