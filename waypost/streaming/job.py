"""Checkpointing, query lifecycle and sink helpers shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waypost.sources.store import KeyedTable


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints in one output directory.

    Restarting a job on the same directory resumes from its checkpoints. Spark then replays the
    in-flight micro-batch, which is safe because the sinks are idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir).rstrip("/")

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output table."""

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger such as ``processingTime="1 minute"``."""
        return [
            sink.option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, sink in self.sinks(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the queries and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``write_batch`` with a label that tables use to detect replays."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
    )


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table``.

    The rows are running totals, so writing a batch is idempotent. A replayed batch must not be
    skipped: Spark commits aggregation state only when the output rows are consumed.
    """
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
