"""Storage for accepted and quarantined rows, written in a single pass over the input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from waypost.schemas import TEXT
from waypost.sources.store import VersionedTable

OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class ValidationCounts:
    """Row counts for each validation outcome."""

    accepted: int
    quarantined: int


class ValidatedTable(VersionedTable):
    """A Parquet table whose ``outcome=accepted`` and ``outcome=quarantined`` partitions commit atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark, path, StructType([*schema, StructField(OUTCOME_COLUMN, TEXT)])
        )

    def screen(
        self, df: DataFrame, is_accepted: Column, label: str = ""
    ) -> ValidationCounts:
        """Split ``df`` on ``is_accepted``, replace both partitions and return the counts observed during the write."""
        observation = Observation()
        classified_df = df.withColumn(
            OUTCOME_COLUMN, F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
        )
        count_exprs = [
            F.count_if(F.col(OUTCOME_COLUMN) == outcome).alias(outcome)
            for outcome in (ACCEPTED, QUARANTINED)
        ]
        self.replace(
            classified_df.observe(observation, *count_exprs),
            label,
            partition_by=[OUTCOME_COLUMN],
        )
        return ValidationCounts(**observation.get)

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._with_outcome(ACCEPTED)

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return self._with_outcome(QUARANTINED)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.read().filter(F.col(OUTCOME_COLUMN) == outcome).drop(OUTCOME_COLUMN)
