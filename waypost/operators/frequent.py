"""Find a column's frequent values (heavy hitters) without shuffling the long tail."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_MERGE_TASKS = 64


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return every value in at least a ``support`` fraction of the non-null rows, and none in under half of that.

    Each value has its count ``estimate`` and the exact ``total`` of non-null rows. Every task builds a
    fixed-size frequent-items sketch. Tracking ``12 / support`` items keeps the error below a
    quarter of ``support``, so the cutoff is three quarters of it. Sketches are merged in two
    stages, so that no single task receives them all.
    """
    max_tracked = math.ceil(12 / support)
    max_results = math.ceil(2 / support)
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant, which returns no rows for empty input.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS ({column}, estimate)",
            "total",
        )
        .filter(F.col("estimate") >= F.col("total") * (0.75 * support))
    )
