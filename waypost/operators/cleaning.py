"""Build the catalogue by cleaning, deduplicating and assigning ids to raw registry listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import (
    STANDARD_KEYWORDS,
    UNKNOWN,
    UNRATED,
    extract_city,
    tags_of,
)
from waypost.operators.ranking import NumberedRows, number_rows
from waypost.schemas import LISTING_COLUMNS, LISTING_DETAILS, LISTING_KEY, PLACES_SCHEMA

TRIMMED_COLUMNS = ("place_type", "place_name", "address", "district")
DEFAULTS = {"district": UNKNOWN, "grade": UNRATED}


def trim_fields(listings: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (not other whitespace) from columns padded during data entry."""
    return listings.withColumns({name: F.trim(name) for name in TRIMMED_COLUMNS})


def clean_fields(listings: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Trim fields, then fill null districts and grades with defaults.

    Empty strings and 'N/A' are treated as null only if listed in ``null_tokens``.
    """
    trimmed = trim_fields(listings)
    if null_tokens:
        trimmed = trimmed.replace(list(null_tokens), None, subset=list(LISTING_COLUMNS))
    return trimmed.fillna(DEFAULTS)


def dedupe(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by name and address, adding ``n_copies``. Null keys compare equal.

    Keeps the most complete row, breaking ties by the smallest values so input order does not matter.
    Unlike a window function, the aggregation reduces duplicates before the shuffle.
    """
    missing_count_sql = " + ".join(
        f"int({name} IS NULL OR trim({name}) IN ('', '{DEFAULTS.get(name, '')}'))"
        for name in LISTING_DETAILS
    )
    deduplicated = listings.groupBy(*LISTING_KEY).agg(
        F.min(
            F.struct(F.expr(missing_count_sql).alias("gaps"), *LISTING_DETAILS)
        ).alias("survivor"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select("*", "survivor.*").select(*LISTING_COLUMNS, "n_copies")


def assign_place_ids(listings: DataFrame) -> NumberedRows:
    """Assign a sequential ``place_id`` to deduplicated listings, ordered by name and address with nulls first."""
    return number_rows(listings, LISTING_KEY, "place_id")


def with_city_and_tags(
    listings: DataFrame, keywords: Mapping[str, str] = STANDARD_KEYWORDS
) -> DataFrame:
    """Add ``city``, parsed from the address, and ``tags``, derived from the place name and type."""
    return listings.withColumns(
        {
            "city": extract_city("address"),
            "tags": tags_of("place_name", "place_type", keywords),
        }
    )


def build_catalogue(
    raw_listings: DataFrame, keywords: Mapping[str, str] = STANDARD_KEYWORDS
) -> NumberedRows:
    """Clean, deduplicate and assign ids to raw listings. City and tags are added last to avoid shuffling them."""
    places, n_places = assign_place_ids(
        dedupe(clean_fields(raw_listings)).drop("n_copies")
    )
    return NumberedRows(
        with_city_and_tags(places, keywords).select(*PLACES_SCHEMA.names), n_places
    )


def compute_cleaning_counts(raw_listings: DataFrame) -> DataFrame:
    """Return one row counting raw, retained and dropped listings and null districts and grades, in a single scan."""
    listing_counts = (
        trim_fields(raw_listings)
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(district IS NULL) AS no_district"),
            F.expr("count_if(grade IS NULL) AS no_grade"),
        )
    )
    return listing_counts.selectExpr(
        "sum(copies) AS n_raw",
        "count(*) AS n_clean",
        "sum(copies - 1) AS n_dropped",
        "sum(no_district) AS n_no_district",
        "sum(no_grade) AS n_no_grade",
    ).fillna(0)
