"""Streaming jobs for the registry's CSV exports and change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waypost.functions.listings import extract_city
from waypost.operators import changes
from waypost.operators.cleaning import trim_fields
from waypost.schemas import (
    LISTING_KEY,
    LISTING_STATES_SCHEMA,
    LONG,
    TEXT,
    TYPE_COUNTS_SCHEMA,
    struct_of,
)
from waypost.sources.exports import parse_listings, split_records
from waypost.sources.store import KeyedTable, VersionedTable
from waypost.streaming.job import StreamJob, build_batch_writer
from waypost.workspace import cached, checkpoint_with_count

DISTINCT_LISTINGS_SCHEMA = struct_of(
    place_name=TEXT, address=TEXT, city=TEXT, n_records=LONG, first_file_id=LONG
)
MALFORMED_RECORDS_SCHEMA = struct_of(file_id=LONG, malformed_record=TEXT)


class DistinctListings(StreamJob):
    """Deduplicate exported listings by name and address, adding each one's city and record count."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.listings = KeyedTable(
            spark, f"{self.folder}/listings", DISTINCT_LISTINGS_SCHEMA, LISTING_KEY
        )
        self.quarantine = VersionedTable(
            spark, f"{self.folder}/quarantine", MALFORMED_RECORDS_SCHEMA
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"listings": build_batch_writer(stream_df, self._store)}

    def result(self) -> DataFrame:
        return self.listings.read_or_empty()

    def _store(self, files_df: DataFrame, label: str) -> None:
        records_df, n_records = checkpoint_with_count(
            parse_listings(split_records(files_df))
        )
        self.quarantine.append(
            records_df.select(*MALFORMED_RECORDS_SCHEMA.names).dropna(), label
        )
        incoming_df = trim_fields(records_df.filter("malformed_record IS NULL"))
        incoming_df = incoming_df.selectExpr(
            *LISTING_KEY, "1L AS n_records", "file_id AS first_file_id"
        )
        stored_df = self.listings.read_near(incoming_df, n_records).drop("city")
        merged_df = (
            incoming_df.withColumn("has_arrived", F.lit(True))
            .unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*LISTING_KEY)
            .agg(
                F.sum("n_records").alias("n_records"),
                F.min("first_file_id").alias("first_file_id"),
                F.bool_or("has_arrived").alias("has_arrived"),
            )
        )
        changed_df = merged_df.filter("has_arrived").drop("has_arrived")
        self.listings.upsert(
            changed_df.withColumn("city", extract_city("address")), label
        )


class OpenListingCounts(StreamJob):
    """Maintain the number of open listings per district and type from the change feed.

    A listing that changes group must be subtracted from its old one, but streaming aggregations do
    not support retractions. Each listing's latest update is therefore kept in a state table, and
    the counts are adjusted by the difference between the stored and the new state.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.states = KeyedTable(
            spark, f"{self.folder}/listing_states", LISTING_STATES_SCHEMA, LISTING_KEY
        )
        self.counts = VersionedTable(spark, f"{self.folder}/counts", TYPE_COUNTS_SCHEMA)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": build_batch_writer(stream_df, self._store)}

    def result(self) -> DataFrame:
        return self.counts.read_or_empty().withColumnRenamed("n_places", "n_listings")

    def _store(self, updates_df: DataFrame, label: str) -> None:
        incoming_df, n_incoming = checkpoint_with_count(
            changes.get_latest_updates(updates_df)
        )
        stored_df = self.states.read_near(incoming_df, n_incoming)
        with cached(
            changes.filter_newer_than_stored(
                incoming_df, stored_df, LISTING_KEY, changes.UPDATE_ORDER
            )
        ) as newer_df:
            # Write the counts first: they need the previous states, which the upsert replaces.
            if not self.counts.has(label):
                old_key = changes.build_count_key("stored.")
                new_key = changes.build_count_key()
                transitions_df = newer_df.select(
                    old_key.alias("before"), new_key.alias("after")
                )
                self.counts.replace(
                    changes.apply_count_changes(
                        self.counts.read_or_empty(), transitions_df
                    ),
                    label,
                )
            self.states.upsert(newer_df.drop("stored"), label)
