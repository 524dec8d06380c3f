"""Temporary storage for large intermediate tables, scoped to a single job run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waypost.workspace import make_temp_path

# Makes Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FULL_HEAP_SHARE = 2 / 3


class Scratch:
    """A temporary directory of Parquet tables on shared storage, deleted when the ``with`` block exits.

    Like a checkpoint, a scratch table truncates lineage and survives executor loss. It is also compressed,
    supports column pruning and gives the planner size statistics. Call ``pin`` on results needed after the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_temp_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        scratch_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table and return a DataFrame that reads from it."""
        return write_and_reread(rows, f"{self._folder}/{next(self._numbers)}")

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized_df, observation.get

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count them in the same pass."""
        materialized_df, metrics = self.keep_measured(rows, n_rows=F.count("*"))
        return materialized_df, metrics["n_rows"]


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet, and read them back."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    _free_unused_broadcasts(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _free_unused_broadcasts(spark: SparkSession) -> None:
    """Request a GC when the driver heap is large, since Spark only frees unused broadcasts after garbage collection."""
    runtime = spark._jvm.Runtime.getRuntime()
    if runtime.totalMemory() > FULL_HEAP_SHARE * runtime.maxMemory():
        runtime.gc()
