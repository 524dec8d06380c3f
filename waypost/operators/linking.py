"""Entity resolution: link differently spelled listings that refer to the same business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.text import normalised_match_key
from waypost.operators.cleaning import trim_fields
from waypost.operators.components import connected_components
from waypost.operators.joins import join_skew_aware
from waypost.operators.ranking import number_rows
from waypost.schemas import LISTING_KEY
from waypost.workspace import pin

# Normalised data-entry placeholders for missing values. They do not identify a business or its location.
PLACEHOLDERS = ("", "na", "none", "unknown")
MIN_FUZZY_MATCH_LENGTH = 6
NUMBER_WITH_UNIT = r"(\p{Nd}+)(?:[-/ ]?(\p{L})(?![\p{L}'.]))?"

# Columns that identify a listing after normalising case, whitespace and punctuation.
MATCH_KEY_COLUMNS = ("name_key", "address_key", "numbers")


def count_spellings(raw_listings: DataFrame) -> DataFrame:
    """Count the rows for each distinct trimmed name and address, as ``n_rows``."""
    return (
        trim_fields(raw_listings)
        .groupBy(*LISTING_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def with_spelling_keys(listings: DataFrame) -> DataFrame:
    """Add ``name_key`` and ``address_key``, normalised to lowercase letters and digits only."""
    return listings.withColumns(
        {
            "name_key": normalised_match_key("place_name"),
            "address_key": normalised_match_key("address"),
        }
    )


def find_spelling_variants(raw_listings: DataFrame) -> DataFrame:
    """Return the groups of listings that differ only in case, whitespace or punctuation."""
    return (
        with_spelling_keys(count_spellings(raw_listings))
        .groupBy("name_key", "address_key")
        .agg(F.count("*").alias("n_spellings"), F.sum("n_rows").alias("n_rows"))
        .filter("n_spellings > 1 AND name_key != '' AND address_key != ''")
    )


def link_businesses(raw_listings: DataFrame) -> DataFrame:
    """Assign each distinct spelling a ``listing_id``, and a ``business_id`` shared with its linked listings.

    Two listings are linked if, ignoring case, whitespace and punctuation, they are equal or one
    edit apart: a letter deleted, inserted, substituted or moved. Their numbers must match, including units
    such as 12-A, which keeps a chain's branches separate even on the same street. Links are
    transitive, and ``business_id`` is the first ``listing_id`` in the cluster. A listing without
    a usable name or address is not linked.

    There are no pairwise comparisons. Each listing is expanded into single-deletion variants that
    serve as bucket keys, and is linked to the first listing in each bucket.
    """
    listings = number_rows(
        count_spellings(raw_listings), LISTING_KEY, "listing_id"
    ).rows
    listings = pin(
        with_spelling_keys(listings).withColumn(
            "numbers", F.concat_ws("|", *map(_numbers, LISTING_KEY))
        )
    )
    matchable = listings.filter(
        ~F.col("name_key").isin(*PLACEHOLDERS)
        & ~F.col("address_key").isin(*PLACEHOLDERS)
    )
    match_keys = pin(
        matchable.groupBy(*MATCH_KEY_COLUMNS).agg(F.min("listing_id").alias("node"))
    )
    businesses = match_keys.join(
        connected_components(pin(_find_fuzzy_matches(match_keys))), "node", "left"
    )
    return listings.join(businesses, list(MATCH_KEY_COLUMNS), "left").selectExpr(
        "listing_id",
        *LISTING_KEY,
        "n_rows",
        "coalesce(component, node, listing_id) AS business_id",
    )


def _find_fuzzy_matches(match_keys: DataFrame) -> DataFrame:
    """Return ``(node, other)`` edges between distinct match keys equal in one field and one edit apart in the other."""
    blocked = match_keys.selectExpr(
        "node",
        "numbers",
        "stack(2, 'address', address_key, name_key, 'name', name_key, address_key) AS (field, exact, text)",
    ).selectExpr(
        "node", "field", "text", "md5(concat_ws('/', field, numbers, exact)) AS block"
    )
    # Most blocks are singletons, so drop them before exploding to one variant per character.
    block_sizes = blocked.groupBy("block").agg(
        F.count("*").alias("size"), F.min("node").alias("first_in_block")
    )
    variants = (
        join_skew_aware(
            blocked,
            pin(block_sizes.filter("size > 1").drop("size")),
            "block",
            source=blocked,
        )
        .withColumn("cut", F.explode(_deletion_positions("text")))
        .selectExpr(
            "node",
            "first_in_block",
            "xxhash64(field, left(text, cut) || substr(text, cut + 2)) AS variant",
        )
    )
    # A bucket only holds strings within one deletion of its variant, so the alphabet size bounds the window partition.
    first_in_bucket = F.min("node").over(
        Window.partitionBy("variant", "first_in_block")
    )
    return (
        variants.select("node", first_in_bucket.alias("other"))
        .filter("node != other")
        .distinct()
    )


def _numbers(field: str) -> Column:
    """Extract the field's numbers in order, each with its unit letter: '1/2, Unit 12-A' gives '1,2,12a'."""
    matches = F.regexp_extract_all(F.lower(field), F.lit(NUMBER_WITH_UNIT), 0)
    return F.translate(F.array_join(matches, ","), "-/ ", "")


def _deletion_positions(column: str) -> Column:
    """Return every character position, plus one past the end (no deletion).

    Short strings get only the latter, because a single edit could produce a different word.
    """
    length = F.length(column)
    return F.sequence(
        F.when(length < MIN_FUZZY_MATCH_LENGTH, length).otherwise(0), length
    )
