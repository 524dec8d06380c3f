"""An append-only Parquet table partitioned by day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.schemas import DATE, INT, struct_of
from waypost.sources.files import Folder
from waypost.sources.ledger import VersionLog

LOADS_DIR = "_loads"


class DailyTable:
    """A date-partitioned table that appends late-arriving rows without rewriting existing data.

    Each row is tagged with the number of the load that wrote it. Readers filter out
    uncommitted loads, so a partially written load can be retried safely.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str = "rated_on"
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.folder = Folder(spark, path)
        self.ledger = VersionLog(spark, f"{self.folder.path}/{LOADS_DIR}")

    @classmethod
    def found_in(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> DailyTable | None:
        """Return the table at ``path`` if it has a load log and at least one partition, otherwise None."""
        folder = Folder(spark, path)
        partition_paths = folder.matches("*=*") if folder.has_match(LOADS_DIR) else []
        return (
            cls(spark, path, schema, partition_paths[0].rsplit("/", 1)[1].split("=")[0])
            if partition_paths
            else None
        )

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return self.ledger.has(label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` partitioned by day, unless a load with this label is already committed."""
        if self.has(label):
            return
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        rebalanced_df = df.select(*self.schema.names, self.day).hint(
            "rebalance", self.day
        )
        with self.ledger.writing("load", label) as load:
            writer = rebalanced_df.withColumn("load", F.lit(load.number)).write
            writer.mode("append").partitionBy(self.day).parquet(self.folder.path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read committed rows. If ``days`` is given, only files in those partitions are listed and read."""
        committed_loads = {load.number for load in self.ledger.committed()}
        latest_load = max(committed_loads, default=0)
        failed_loads = sorted(set(range(1, latest_load)) - committed_loads)
        partition_paths = self.folder.matches(f"{self.day}=*")
        if days is not None:
            requested_days = {day.isoformat() for day in days}
            partition_paths = [
                path
                for path in partition_paths
                if path.rsplit("=", 1)[-1] in requested_days
            ]
        storage_schema = StructType(
            [*self.schema, *struct_of(load=INT, **{self.day: DATE})]
        )
        reader = self.spark.read.schema(storage_schema)
        if partition_paths:
            reader = reader.option("basePath", self.folder.path)
        return (
            reader.parquet(*partition_paths)
            .filter((F.col("load") <= latest_load) & ~F.col("load").isin(failed_loads))
            .drop("load")
        )
