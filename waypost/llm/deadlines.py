"""Exact earliest-deadline-first (EDF) scheduling, without a sequential simulation in a single task.

Assigning each slot to the highest-priority released block is equivalent to assigning each block, in priority
order, the first free slot at or after its release. Time is partitioned into spans, and blocks into batches by
priority, both sized at about the square root of the block count. Slots are then assigned in three passes:

1. Per span, to the blocks released in it. A block that gets no slot here is deferred to the next span.
   The rest are jointly feasible, so their final span depends only on its remaining capacity.
2. Per batch, from the start of each block's earliest span. The slots a batch fills depend only on
   counts, not on the order of the preceding blocks. This determines the final span of every block.
3. Per span, to the blocks assigned to it, using their actual release times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.ranking import Order, number_rows
from waypost.workspace import compute_num_partitions, pin

BLOCKS_PER_TASK = 50_000


def schedule_earliest_deadline_first(
    blocks: DataFrame, tie_breakers: Order
) -> DataFrame:
    """Add a zero-based ``slot``. Each slot goes to the block with the earliest ``deadline`` among those released.

    Equal deadlines are ordered by ``tie_breakers``. The ``release`` times must leave no idle slot before the last block.
    """
    ranked, n_blocks = number_rows(blocks, ["deadline", *tie_breakers], "rank")
    width = math.isqrt(n_blocks) + 1
    n_partitions = compute_num_partitions(
        blocks.sparkSession, n_blocks, BLOCKS_PER_TASK
    )
    span_slots = F.expr(f"sequence(span * {width}, (span + 1) * {width} - 1)")

    def build_queues(df: DataFrame, key: str) -> DataFrame:
        block = F.struct("rank", *(name for name in df.columns if name != "rank"))
        return (
            df.repartition(n_partitions, key)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(block)).alias("queue"))
        )

    def schedule_per_span(df: DataFrame, time_col: str) -> DataFrame:
        with_span = df.select(
            *ranked.columns, F.expr(f"{time_col} DIV {width}").alias("span")
        )
        return _assign_free_slots(
            build_queues(with_span, "span").withColumn("free", span_slots), "release"
        )

    earliest_span = F.col("span") + F.col("slot").isNull().cast("int")
    batch = F.expr(f"(rank - 1) DIV {width}").alias("batch")
    pending = pin(
        schedule_per_span(ranked, "release").select(
            *ranked.columns, batch, earliest_span.alias("span")
        )
    )
    batches = build_queues(pending.withColumn("start", F.col("span") * width), "batch")
    provisional = _assign_free_slots(
        batches.join(_allocate_batch_slots(pending, width, n_partitions), "batch"),
        "start",
    )
    return schedule_per_span(provisional, "slot").select(*blocks.columns, "slot")


def _allocate_batch_slots(
    pending: DataFrame, width: int, n_partitions: int
) -> DataFrame:
    """Return the ``free`` slots each ``batch`` fills, assuming blocks are released at the start of their ``span``."""
    grid = pending.sparkSession.range(width**2, numPartitions=n_partitions)
    counts = (
        grid.selectExpr(f"id DIV {width} AS batch", f"id % {width} AS span", "0 AS n")
        .unionByName(pending.selectExpr("batch", "span", "1 AS n"))
        .repartition(n_partitions, "span")
        .groupBy("span", "batch")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "arrived", F.sum("n").over(Window.partitionBy("span").orderBy("batch"))
        )
        .repartition(n_partitions, "batch")
    )
    preceding_spans = (
        Window.partitionBy("batch")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def first_free_slot(n_arrived: Column) -> Column:
        surplus = F.coalesce(F.sum(n_arrived - width).over(preceding_spans), F.lit(0))
        backlog = surplus - F.least(surplus, F.min(surplus).over(preceding_spans))
        return F.col("span") * width + F.least(backlog + n_arrived, F.lit(width))

    bounds = {
        "low": first_free_slot(F.col("arrived") - F.col("n")),
        "high": first_free_slot(F.col("arrived")),
    }
    free_slots = F.flatten(F.collect_list(F.expr("sequence(low, high - 1)"))).alias(
        "free"
    )
    return (
        counts.withColumns(bounds)
        .filter("low < high")
        .groupBy("batch")
        .agg(free_slots)
        .hint("merge")
    )


def _assign_free_slots(queues: DataFrame, start_col: str) -> DataFrame:
    """Assign each block, in ``queue`` order, the first ``free`` ``slot`` at or after ``start_col``, or null if none."""

    def assign_slot(acc: Column, earliest: Column) -> Column:
        def reserve(slot: Column) -> Column:
            free_slots = F.coalesce(F.array_remove(acc["free"], slot), acc["free"])
            return F.struct(
                free_slots.alias("free"),
                F.array_append(acc["taken"], slot).alias("taken"),
            )

        # Transform a single-element array so the slot lookup is evaluated once rather than once per reference.
        return F.transform(
            F.array(F.array_min(F.filter(acc["free"], lambda slot: slot >= earliest))),
            reserve,
        )[0]

    initial_state = F.struct("free", F.array().cast("array<bigint>").alias("taken"))
    slots = F.aggregate(F.col("queue")[start_col], initial_state, assign_slot)["taken"]
    return queues.select(
        F.inline(F.arrays_zip("queue", slots)).alias("block", "slot")
    ).select("block.*", "slot")
