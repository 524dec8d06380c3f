"""Incremental jobs. Each is idempotent and writes only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waypost.functions.ratings import truncate_to_day
from waypost.operators import changes
from waypost.operators.analytics import count_graded, summarise_districts
from waypost.operators.joins import join_null_safe
from waypost.plans.outputs import Outputs
from waypost.schemas import LISTING_KEY
from waypost.sources.store import REMOVED
from waypost.workspace import pin, checkpoint_with_count


def merge_place_updates(updates: DataFrame, outputs: Outputs) -> None:
    """Merge a change feed into ``places`` by name and address, keeping existing ids.

    ``listing_states`` stores the latest update for each listing, including closures. Each listing in a batch
    is set to its latest update across all batches, so a late-arriving update never overwrites a newer one.
    """
    states = outputs.listing_states
    incoming, n_incoming = checkpoint_with_count(changes.get_latest_updates(updates))
    candidate_states = states.read_near(incoming, n_incoming)
    stored = join_null_safe(
        candidate_states, incoming.select(*LISTING_KEY), LISTING_KEY, "left_semi"
    )
    latest_updates = pin(
        changes.get_latest_per_key(
            incoming.unionByName(stored), LISTING_KEY, changes.UPDATE_ORDER
        )
    )
    states.upsert(latest_updates)
    changed = changes.compute_catalogue_changes(
        outputs.places.read_or_empty(), latest_updates
    )
    outputs.places.upsert(changed.withColumnRenamed("is_closed", REMOVED))


def refresh_district_summary(outputs: Outputs) -> DataFrame:
    """Incrementally update ``district_counts`` from ``places`` and return the summary with each total's change.

    Counts are stored per district and type, since the dominant type cannot be updated without them.
    They are labelled with the catalogue version they reflect, so only later merges are read, each
    exactly once. If the catalogue has since been overwritten, the counts are fully recomputed.
    """
    catalogue = outputs.places
    counts_table = outputs.district_counts
    previous_counts = counts_table.read_or_empty()
    deltas = (
        catalogue.changes_after(
            int(counts_table.latest().label), changes.COUNT_CHANGES_SCHEMA
        )
        if counts_table.exists()
        else None
    )
    counts = (
        count_graded(catalogue.read(), *changes.COUNT_KEY)
        if deltas is None
        else changes.apply_count_changes(previous_counts, deltas)
    )
    counts_table.replace(counts, label=str(catalogue.latest().number))

    previous_totals = summarise_districts(previous_counts).selectExpr(
        "district", "total AS earlier_total"
    )
    comparison = (
        summarise_districts(counts_table.read())
        .join(previous_totals, "district", "full")
        .fillna(0)
    )
    return comparison.selectExpr(
        "district",
        "total",
        "dominant_type",
        "grade_a_count",
        "total - earlier_total AS total_change",
    )


def merge_current_ratings(delivery: DataFrame, label: str, outputs: Outputs) -> None:
    """Upsert a batch into ``current_ratings``. A late-arriving rating never overwrites a newer one."""
    table = outputs.current_ratings
    if not table.has(label):
        incoming, n_incoming = checkpoint_with_count(
            changes.get_latest_ratings(delivery)
        )
        stored = table.read_near(incoming, n_incoming)
        newer = changes.filter_newer_than_stored(
            incoming, stored, changes.RATING_KEY, changes.RATING_ORDER
        )
        table.upsert(newer.drop("stored"), label)


def load_rating_history(delivery: DataFrame, label: str, outputs: Outputs) -> None:
    """Append a batch as is to ``rating_history``, partitioned by rating date."""
    outputs.rating_history.append(
        delivery.withColumn("rated_on", truncate_to_day("rated_at")), label
    )
