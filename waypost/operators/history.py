"""Listing version history (SCD Type 2), with rating aggregates per version.

Both inputs can be skewed: one listing may dominate the change feed, and one place the ratings. So neither key
is used to partition a window, and ratings are never joined to all versions of their place. Both use a range sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.ratings import is_valid
from waypost.operators.changes import clean_updates, get_latest_per_key
from waypost.operators.joins import join_null_safe, join_skew_aware
from waypost.operators.ranking import number_rows, with_prefix_sum
from waypost.schemas import LISTING_KEY, PLACE_HISTORY_SCHEMA
from waypost.workspace import pin, checkpoint_with_count

TRACKED_COLUMNS = ("place_type", "grade", "district", "is_closed")


def place_history(
    places: DataFrame, updates: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the ``build_listing_versions`` rows with the rating count and mean for each validity period."""
    versions = pin(build_listing_versions(places, updates))
    has_place_id = F.col("place_id").isNotNull()
    rating_stats = aggregate_ratings_per_version(versions.filter(has_place_id), ratings)
    history = versions.filter(has_place_id).join(
        rating_stats, ["place_id", "version"], "left"
    )
    history = history.unionByName(
        versions.filter(~has_place_id), allowMissingColumns=True
    )
    return history.fillna({"n_ratings": 0}).select(*PLACE_HISTORY_SCHEMA.names)


def build_listing_versions(places: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per ``version`` of each place, and of each feed-only listing, whose ``place_id`` is null.

    A place's first version is its stored row, not closed and with null ``valid_from``. An update starts a new version
    if it changes any of the ``TRACKED_COLUMNS``. A version ends at ``valid_to``, which is null for the current one.
    """
    changes = _find_state_changes(updates)
    first_change = F.min(F.struct("step", "state", "valid_from", "valid_to")).alias(
        "opening"
    )
    first_changes, n_listings = checkpoint_with_count(
        changes.groupBy(*LISTING_KEY).agg(first_change)
    )

    snapshot = places.withColumn("is_closed", F.lit(False)).select(
        "place_id", *LISTING_KEY, _tracked_state().alias("stored")
    )
    snapshot = join_skew_aware(
        snapshot,
        first_changes,
        LISTING_KEY,
        "left",
        source=places,
        null_safe=True,
        n_table=n_listings,
    )
    # A first update that matches the stored row extends version 1 instead of starting a new version.
    snapshot = pin(
        snapshot.withColumn(
            "is_confirmed", F.col("stored").eqNullSafe(F.col("opening.state"))
        )
    )
    initial_versions = snapshot.selectExpr(
        "place_id",
        *LISTING_KEY,
        "1 AS version",
        "stored.*",
        "if(is_confirmed, opening.valid_to, opening.valid_from) AS valid_to",
    )

    updated = snapshot.filter("opening IS NOT NULL")
    unmatched = join_null_safe(
        first_changes, updated.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_anti"
    )
    version_offsets = updated.selectExpr(
        "place_id", *LISTING_KEY, "opening.step - if(is_confirmed, 1, 2) AS base"
    ).union(unmatched.selectExpr("NULL", *LISTING_KEY, "opening.step - 1"))
    version_offsets, n_offsets = checkpoint_with_count(version_offsets)
    feed_versions = (
        join_skew_aware(
            changes,
            version_offsets,
            LISTING_KEY,
            source=changes,
            null_safe=True,
            n_table=n_offsets,
        )
        .selectExpr(
            "place_id",
            *LISTING_KEY,
            "int(step - base) AS version",
            "state.*",
            "valid_from",
            "valid_to",
        )
        .filter("version > 1 OR place_id IS NULL")
    )
    return feed_versions.unionByName(initial_versions, allowMissingColumns=True)


def aggregate_ratings_per_version(versions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per ``place_id`` and ``version`` from valid, timestamped ratings.

    Ratings before a place's first change or after its last are pre-aggregated before the shuffle. All ratings are
    then sorted together with the version start events, and a running count of starts assigns each to its version.
    """
    bounds = F.min("valid_from").alias("first_change"), F.max("valid_from").alias(
        "last_change"
    )
    change_ranges, n_places = checkpoint_with_count(
        versions.groupBy("place_id").agg(*bounds)
    )
    dated_ratings = (
        ratings.filter(is_valid())
        .dropna(subset="rated_at")
        .select("place_id", "rated_at", "rating")
    )
    event_time = F.when(
        F.col("rated_at") >= F.col("first_change"), F.least("rated_at", "last_change")
    )
    rating_events = (
        join_skew_aware(
            dated_ratings,
            change_ranges,
            "place_id",
            source=dated_ratings,
            n_table=n_places,
        )
        .groupBy("place_id", event_time.alias("moment"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("total"),
            F.lit(0).alias("starts"),
        )
    )
    start_events = versions.selectExpr(
        "place_id", "valid_from AS moment", "version", "1 AS starts"
    )
    events = pin(start_events.unionByName(rating_events, allowMissingColumns=True))
    timeline = with_prefix_sum(
        events, ["place_id", "moment", F.desc("starts")], "starts", "earlier_starts"
    )
    return (
        timeline.groupBy("place_id", F.col("earlier_starts") + F.col("starts"))
        .agg(
            F.max("version").alias("version"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "place_id", "version", "n_ratings", "total / n_ratings AS mean_rating"
        )
    )


def _tracked_state() -> Column:
    return F.struct(*TRACKED_COLUMNS)


def _find_state_changes(updates: DataFrame) -> DataFrame:
    """Materialise each listing's first update and those that change its ``state``, with consecutive ``step`` values."""
    states = clean_updates(updates).select(
        *LISTING_KEY, "changed_at", "update_id", _tracked_state().alias("state")
    )
    states = get_latest_per_key(states, [*LISTING_KEY, "changed_at"], ["update_id"])
    states = states.selectExpr(*LISTING_KEY, "changed_at AS valid_from", "state")
    changes = (
        _with_adjacent(states, "state", -1, "before")
        .filter("NOT state <=> before")
        .select(*states.columns)
    )
    return pin(_with_adjacent(changes, "valid_from", 1, "valid_to"))


def _with_adjacent(
    states: DataFrame, column: str, offset: int, output_column: str
) -> DataFrame:
    """Add a global row number ``step`` and, per listing, the lead (or lag) of ``column`` at ``offset``, or null."""
    numbered = number_rows(states, [*LISTING_KEY, "valid_from"], "step").rows
    shifted = numbered.select(
        (F.col("step") - offset).alias("step"),
        *LISTING_KEY,
        F.col(column).alias(output_column),
    )
    return join_null_safe(numbered, shifted, ["step", *LISTING_KEY], "left")
