"""Tourism profiles: the distribution of place types for a district, city or user."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.workspace import pin, checkpoint_with_count

NULL_TYPE_NAME = "null"
COUNTS_PER_PARTITION = 100_000
MAX_TYPES_SETTING = "spark.sql.pivotMaxValues"


@dataclass(frozen=True)
class Profiles:
    """Place type counts per key: the ``key`` columns, ``total`` and a ``counts`` array aligned with ``types``."""

    rows: DataFrame
    key: tuple[str, ...]
    types: tuple[str | None, ...]

    def type_array(self) -> Column:
        """Return the types as an array literal aligned with ``counts``."""
        return F.lit(list(self.types)).cast("array<string>")

    def wide(self) -> DataFrame:
        """Return the profiles in wide format, with one count column per type."""
        return self.rows.select(*self.key, *self.count_columns(["", *self.key]))

    def count_names(self, reserved: Sequence[str]) -> list[str]:
        """Return a unique column name for each type, avoiding the ``reserved`` names."""
        return _unique_column_names(self.types, reserved)

    def count_columns(self, reserved: Sequence[str]) -> list[Column]:
        """Return one column per element of ``counts``, aliased using ``count_names``."""
        return [
            F.col("counts")[i].alias(name)
            for i, name in enumerate(self.count_names(reserved))
        ]

    def long(self, with_z_scores: bool = False) -> DataFrame:
        """Return one row per key and type, including zero counts, without a cross join."""
        arrays = [
            self.type_array().alias("place_type"),
            F.col("counts").alias("n_places"),
        ]
        if not with_z_scores:
            return self.rows.select(*self.key, F.inline(F.arrays_zip(*arrays)))
        return self.standardised().select(
            *self.key, F.inline(F.arrays_zip(*arrays, F.col("vector").alias("z_score")))
        )

    def shares(self) -> DataFrame:
        """Add a ``vector`` of each type's share of the total, making profiles of different sizes comparable."""
        return self.rows.withColumn(
            "vector", F.expr("transform(counts, n -> n / total)")
        )

    def standardised(self) -> DataFrame:
        """Add a ``vector`` of z-scores so that all types have equal weight. Zero-variance types get 0."""
        if not self.types:
            return self.shares()
        raw = self.rows.withColumn("raw", array_to_vector(F.col("counts")))
        scaler = StandardScaler(
            withMean=True, withStd=True, inputCol="raw", outputCol="vector"
        ).fit(raw)
        return (
            scaler.transform(raw)
            .withColumn("vector", vector_to_array(F.col("vector")))
            .drop("raw")
        )


def build_type_profiles(
    df: DataFrame, key_cols: Sequence[str], weight: str | None = None
) -> Profiles:
    """Count rows, or sum ``weight``, per key and ``place_type``. Null is treated as a type and sorts first.

    The profiles are checkpointed with a partitioning and row order that depend only on their content.
    Seeded k-means is sensitive to both, so this is what makes clustering reproducible.
    """
    count_expr = F.sum(weight) if weight else F.count("*")
    type_counts, n_counts = checkpoint_with_count(
        df.groupBy(*key_cols, "place_type").agg(count_expr.alias("count"))
    )
    max_types = int(df.sparkSession.conf.get(MAX_TYPES_SETTING))
    types = [
        name
        for (name,) in type_counts.select("place_type")
        .distinct()
        .orderBy("place_type")
        .limit(max_types + 1)
        .collect()
    ]
    if len(types) > max_types:
        raise ValueError(
            f"more than {max_types} place types: clean the column or raise {MAX_TYPES_SETTING}"
        )

    pivot_cols = [f"type_{i}" for i in range(len(types))]
    partitioned = type_counts.repartition(
        max(math.ceil(n_counts / COUNTS_PER_PARTITION), 1), *key_cols
    )
    wide = (
        partitioned.groupBy(*key_cols)
        .pivot("place_type", types)
        .sum("count")
        .toDF(*key_cols, *pivot_cols)
        .fillna(0, pivot_cols)
    )
    profiles = wide.select(
        *key_cols, F.array(*pivot_cols).cast("array<bigint>").alias("counts")
    )
    profiles = profiles.withColumn(
        "total", F.expr("aggregate(counts, 0L, (total, n) -> total + n)")
    )
    return Profiles(
        pin(profiles.sortWithinPartitions(*key_cols)), tuple(key_cols), tuple(types)
    )


def _unique_column_names(
    types: Sequence[str | None], reserved: Sequence[str]
) -> list[str]:
    """Return a column name per type, appending underscores on collision. Like Spark, compare case-insensitively."""
    used_names = {name.lower() for name in reserved}
    names = []
    for place_type in types:
        name = NULL_TYPE_NAME if place_type is None else place_type
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
