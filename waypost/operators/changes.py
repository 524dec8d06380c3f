"""Compute incremental changes to stored rows from a change feed or a batch of ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import has_top_grade
from waypost.functions.ratings import is_valid
from waypost.operators.analytics import roll_up_counts
from waypost.operators.cleaning import (
    assign_place_ids,
    clean_fields,
    with_city_and_tags,
)
from waypost.operators.joins import join_null_safe, join_skew_aware
from waypost.schemas import LISTING_DETAILS, LISTING_KEY, PLACES_SCHEMA, TEXT, struct_of
from waypost.workspace import pin

UPDATE_ORDER = ("changed_at", "update_id")
RATING_KEY = ("user_id", "place_id")
RATING_ORDER = ("rated_at", "rating")

COUNT_KEY = ("district", "place_type")
COUNTED_FIELDS_SCHEMA = struct_of(district=TEXT, place_type=TEXT, grade=TEXT)
COUNT_CHANGES_SCHEMA = struct_of(
    before=COUNTED_FIELDS_SCHEMA, after=COUNTED_FIELDS_SCHEMA
)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*order_cols, *other_cols)).alias("latest"))
        .select(*key_cols, "latest.*")
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Keep incoming rows that have a new key or are newer than the stored row, which is added as ``stored``."""
    stored_values = F.struct(*(name for name in stored.columns if name not in key_cols))
    existing = stored.select(*key_cols, stored_values.alias("stored"))
    is_newer = F.struct(*order_cols) > F.struct(
        *(f"stored.{name}" for name in order_cols)
    )
    return join_null_safe(incoming, existing, key_cols, "left").filter(
        F.col("stored").isNull() | is_newer
    )


def clean_updates(updates: DataFrame) -> DataFrame:
    """Apply the listing cleaning rules to updates, defaulting a null ``is_closed`` to false."""
    return clean_fields(updates).fillna({"is_closed": False}).drop("received_at")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update for each listing, regardless of arrival order."""
    return get_latest_per_key(clean_updates(updates), LISTING_KEY, UPDATE_ORDER)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and place. Ties go to the higher rating."""
    valid_ratings = (
        ratings.filter(is_valid())
        .dropna(subset="rated_at")
        .select(*RATING_KEY, *RATING_ORDER)
    )
    return get_latest_per_key(valid_ratings, RATING_KEY, RATING_ORDER)


def build_count_key(prefix: str = "") -> Column:
    """Build a struct of the columns a listing is counted by, or null if the listing is closed."""
    return F.when(
        ~F.col(f"{prefix}is_closed"),
        F.struct(*(f"{prefix}{name}" for name in COUNTED_FIELDS_SCHEMA.names)),
    )


def compute_catalogue_changes(
    places: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Return the places that ``latest_updates`` modifies, closes or inserts, skipping no-op updates.

    ``latest_updates`` should hold one update per listing and be materialised with ``pin``. The result
    has the catalogue columns, ``is_closed``, and the ``before`` and ``after`` count keys. Existing
    places keep their id, city and tags. New places get the next sequential ids and a derived city and tags.
    """
    existing = places.select(
        *LISTING_KEY,
        "place_id",
        "city",
        "tags",
        F.struct(*LISTING_DETAILS).alias("stored"),
    )
    matched = pin(
        join_skew_aware(
            existing, latest_updates, LISTING_KEY, source=places, null_safe=True
        )
    )
    before = F.struct(*(f"stored.{name}" for name in COUNTED_FIELDS_SCHEMA.names))
    updated = matched.filter(
        F.col("is_closed") | (F.struct(*LISTING_DETAILS) != F.col("stored"))
    )

    matched_keys = matched.select(*LISTING_KEY).distinct()
    new_listings = join_null_safe(
        latest_updates.filter("NOT is_closed"), matched_keys, LISTING_KEY, "left_anti"
    )
    max_id = places.selectExpr("coalesce(max(place_id), 0)").scalar()
    inserted = with_city_and_tags(assign_place_ids(new_listings).rows).withColumn(
        "place_id", F.col("place_id") + max_id
    )

    changes = updated.withColumn("before", before).unionByName(
        inserted, allowMissingColumns=True
    )
    return changes.select(
        *PLACES_SCHEMA.names, "is_closed", "before", build_count_key().alias("after")
    )


def apply_count_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Update counts per district and type by subtracting each ``before`` and adding each ``after``; drop empty groups."""
    deltas = changes.selectExpr(
        "stack(2, -1, before, 1, after) AS (n_places, listing)"
    ).dropna()
    grade_a_delta = (F.col("n_places") * has_top_grade().cast("int")).alias(
        "grade_a_count"
    )
    deltas = deltas.select("n_places", "listing.*").select(
        *COUNT_KEY, "n_places", grade_a_delta
    )
    return roll_up_counts(counts.unionByName(deltas), *COUNT_KEY).filter("n_places > 0")
