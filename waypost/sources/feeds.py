"""Streaming file sources and table replays for backfills."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.ratings import truncate_to_day
from waypost.schemas import INPUT_TABLES
from waypost.sources.exports import with_file_metadata
from waypost.sources.tables import CSV_GLOB, read_table, get_table_path
from waypost.workspace import make_temp_path

REPLAY_BATCHES = 3
MIN_FILES_PER_BATCH = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``path``."""
    return (
        spark.readStream.schema(schema)
        .options(**_rate_limit_options(files_per_batch))
        .parquet(str(path))
    )


def read_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines with file metadata from CSV files arriving in ``path``. A file never spans micro-batches."""
    reader = spark.readStream.options(**_rate_limit_options(files_per_batch))
    return with_file_metadata(
        reader.text(str(path), lineSep="\n", pathGlobFilter=CSV_GLOB)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table, unchanged, as a stream of roughly ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied to shared
    storage as smaller files, since a file cannot be split across micro-batches.
    """
    table_df = read_table(spark, data_dir, table_name)
    path = get_table_path(data_dir, table_name)
    min_files = n_batches * MIN_FILES_PER_BATCH
    if len(table_df.inputFiles()) < min_files:
        path = make_temp_path(spark, f"{table_name}-replay")
        table_df.write.option(
            "maxRecordsPerFile", math.ceil(table_df.count() / min_files)
        ).parquet(path)
        table_df = spark.read.schema(table_df.schema).parquet(path)
    return read_parquet_stream(
        spark,
        path,
        INPUT_TABLES[table_name],
        math.ceil(len(table_df.inputFiles()) / n_batches),
    )


def iter_monthly_batches(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a label (e.g. 2025-01) and a DataFrame for each calendar month of ``received_at``, oldest first."""
    months = (
        df.select(F.trunc(truncate_to_day("received_at"), "month")).distinct().collect()
    )
    for (month,) in sorted(months):
        next_month = (month + timedelta(days=31)).replace(day=1)
        month_filter = f"received_at >= TIMESTAMP_NTZ '{month}' AND received_at < TIMESTAMP_NTZ '{next_month}'"
        yield f"{month:%Y-%m}", df.filter(month_filter)


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
