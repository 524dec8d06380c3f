"""Ranking and consecutive row numbering without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.joins import join_null_safe
from waypost.workspace import pin, checkpoint_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's position in these low bits and the partition ID in the upper bits.
POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame whose rows are numbered from 1 to ``size``."""

    rows: DataFrame
    size: int


def top_rows(
    df: DataFrame, order_by: Order, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows with their rank. The limit is applied before the window function."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank.

    Spark applies the limit on both sides of the shuffle, so even a skewed group shuffles at most
    ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> NumberedRows:
    """Assign consecutive row numbers starting at 1, sorted by ``order_by``.

    The rows are sorted into range partitions and checkpointed, so that Spark's sampled range boundaries
    cannot change. A row's number is its position in its partition plus the size of all earlier partitions.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    partition_id = F.shiftright(output_col, POSITION_BITS)
    sorted_df, metrics = checkpoint_with_metrics(
        sorted_df, size=F.count("*"), last_partition=F.max(partition_id)
    )
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if metrics["last_partition"]
        else {}
    )
    position = F.col(output_col).bitwiseAND(2**POSITION_BITS - 1)
    return NumberedRows(
        sorted_df.withColumn(
            output_col, _partition_offset(partition_id, partition_sizes) + position + 1
        ),
        metrics["size"],
    )


def with_prefix_sum(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``value_col``, sorted by ``order_by``.

    As in ``number_rows``, each range partition is summed independently, then offset by the totals of earlier ones.
    """
    partitioned = pin(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy(output_col).sum(value_col).collect())
    running_window = (
        Window.partitionBy(output_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(value_col).over(running_window) - F.col(value_col)
    repartitioned = partitioned.repartitionById(max(totals, default=0) + 1, output_col)
    return repartitioned.withColumn(
        output_col, _partition_offset(F.col(output_col), totals) + local_prefix_sum
    )


def _partition_offset(partition_id: Column, totals: Mapping[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id.cast("int")
    ]


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Assign consecutive row numbers starting at 1 within each group. Scales to groups of any size."""
    numbered = number_rows(df, [*group_cols, *order_by], output_col).rows
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("group_start")
    )
    position = F.col(output_col) - F.col("group_start") + 1
    return (
        join_null_safe(numbered, group_starts, group_cols)
        .withColumn(output_col, position)
        .drop("group_start")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest ``count_col``, breaking ties by ascending value, nulls first."""
    return F.min(F.struct(-F.col(count_col), F.col(value_col).alias("value")))["value"]


def collect_in_rank_order(value_col: Column | str, rank_col: str = "rank") -> Column:
    """Collect a group's values into an array in rank order. The group should already be limited to its top rows."""
    value_col = F.col(value_col) if isinstance(value_col, str) else value_col
    return F.sort_array(F.collect_list(F.struct(rank_col, value_col.alias("value"))))[
        "value"
    ]
