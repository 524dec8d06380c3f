"""Mix sources to target weights with proportionate-fair (Pfair) scheduling, using only built-in Spark functions.

Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and must be
scheduled before slot ``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest
deadline meets all deadlines, so after any ``t`` slots a source is less than one block away from
``w * t`` (Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress", 1996).

Weights are integer shares, so the schedule repeats with a period equal to their sum. One period is
computed from the weights alone, and each block's slot is derived from it with arithmetic and a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.columns import unique_column_name
from waypost.llm.deadlines import BLOCKS_PER_TASK, schedule_earliest_deadline_first
from waypost.operators.joins import (
    broadcast_if_few_rows,
    join_null_safe,
    join_skew_aware,
)
from waypost.operators.ranking import number_rows
from waypost.workspace import (
    compute_num_partitions,
    pin,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# A mapping from source to weight, or a DataFrame with one row per ``source`` and its ``share``. All unlisted
# sources, including the null source, share the weight of None.
Weights = Mapping[str | None, int] | DataFrame

BLOCK_SIZE = 4
# A source's turns are generated in runs of this length, to spread a heavily weighted source across tasks.
TURNS_PER_RUN = 64


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute weights proportional to source size raised to ``exponent``, capped at each source's block count.

    An exponent below 1 downweights large sources. Every ``source``, including the null one, gets its own
    ``share``: a quota of at least one block, regardless of the number of sources.
    """
    sizes = pin(
        docs.groupBy("source").agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    )
    # Safe to collect: sources with n blocks in total have fewer than sqrt(2n) distinct sizes.
    histogram = sizes.groupBy("n_blocks").count().collect()
    scale = sum(n * count for n, count in histogram) / (
        math.fsum(n**exponent * count for n, count in histogram) or 1
    )
    return sizes.select(
        "source",
        F.least("n_blocks", F.ceil(scale * F.pow("n_blocks", exponent))).alias("share"),
    )


def schedule_sources(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_SIZE, seed: int = 42
) -> DataFrame:
    """Randomly group each source into blocks of ``block_size`` documents and assign every block a slot.

    Returns for every row: ``doc_id``, ``source``, its target ``weight`` as a fraction, its ``block``
    in the source, the block's ``release``, ``deadline`` and ``slot``, the row's ``position`` (its slot
    times the block size plus its offset in the block) and ``in_mixture``. The mixture ends at the first
    slot whose source is exhausted, since the weights cannot hold beyond it. Later blocks keep their slots.

    Deadline ties are broken alphabetically by source, None first. A source without a weight gets
    nulls and is excluded from the mixture; a weight without documents is dropped and the rest are
    renormalised. A source's last block may be partial. Duplicate rows and null ids count as documents, and
    texts and other columns are not read. The cost of scheduling a period grows with the sum of the weights.
    """
    shares = _weights_to_df(docs.sparkSession, weights).withColumn(
        "stream", F.col("source")
    )
    doc_streams = join_skew_aware(
        docs.select("doc_id", "source"),
        shares.drop("share"),
        "source",
        "left",
        source=docs,
    )
    shuffled = number_rows(
        doc_streams,
        ["stream", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "source"],
        "number",
    ).rows

    stream_ranges = shuffled.groupBy("stream").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    weighted = join_null_safe(
        stream_ranges, shares.filter("share > 0").drop("source"), ["stream"]
    )
    streams, metrics = checkpoint_with_metrics(
        weighted, n_streams=F.count("*"), period=F.sum("share")
    )
    period = metrics["period"] or 1
    period_schedule = pin(_schedule_period(streams, period))

    def with_slot(df: DataFrame, block_expr: str) -> DataFrame:
        keyed = df.withColumn("block", F.expr(block_expr)).withColumn(
            "turn", F.expr("block % share")
        )
        joined = join_skew_aware(
            keyed, period_schedule, ["first", "turn"], "left", n_table=period
        )
        return joined.withColumn("slot", F.expr(f"block DIV share * {period} + slot"))

    end_slot = (
        with_slot(streams, f"(size + {block_size} - 1) DIV {block_size}")
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    enriched = join_skew_aware(
        shuffled,
        streams,
        "stream",
        "left",
        shuffled,
        null_safe=True,
        n_table=metrics["n_streams"],
    )
    return with_slot(enriched, f"(number - first) DIV {block_size}").selectExpr(
        "doc_id",
        "source",
        f"share / {period} AS weight",
        "block",
        f"block * {period} DIV share AS release",
        f"((block + 1) * {period} + share - 1) DIV share AS deadline",
        "slot",
        f"slot * {block_size} + (number - first) % {block_size} AS position",
        f"coalesce(slot < {end_slot}, false) AS in_mixture",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_SIZE, seed: int = 42
) -> DataFrame:
    """Return the rows that ``schedule_sources`` includes in the mixture, unchanged and in schedule order.

    Rows with the same id and source are kept or dropped together, and are sorted by their earliest position.
    """
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "position")
    join_key = F.xxhash64("doc_id", "source")
    mixture = schedule_sources(docs, weights, block_size, seed).filter("in_mixture")
    positions = checkpoint_with_count(
        mixture.groupBy(join_key.alias(key_col)).agg(
            F.min("position").alias(position_col)
        )
    )
    return (
        docs.join(broadcast_if_few_rows(*positions), join_key == F.col(key_col))
        .orderBy(position_col)
        .drop(key_col, position_col)
    )


def _weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return them as a DataFrame of ``source`` and ``share``."""
    if isinstance(weights, DataFrame):
        n_valid = F.count_if(F.expr("share >= 0 AND share % 1 = 0")).alias("n_sound")
        if (
            not weights.groupBy("source")
            .agg(n_valid, F.count("*").alias("n"))
            .filter("n > 1 OR n_sound = 0")
            .isEmpty()
        ):
            raise ValueError(
                "weights must be whole numbers from 0, one for each source"
            )
        return weights.select("source", F.col("share").cast("bigint"))
    if not all(isinstance(n, int) and n >= 0 for n in weights.values()):
        raise ValueError("weights must be whole numbers from 0")
    weights_json = F.lit(
        json.dumps([{"source": name, "share": int(n)} for name, n in weights.items()])
    )
    shares = F.from_json(weights_json, "array<struct<source: string, share: bigint>>")
    return spark.range(1, numPartitions=1).select(F.inline(shares))


def _schedule_period(streams: DataFrame, period: int) -> DataFrame:
    """Assign a ``slot`` to each stream ``turn`` in one period. Streams are keyed by their ``first`` row number."""
    turns = (
        streams.selectExpr(
            "first", "share", f"explode(sequence(0, share - 1, {TURNS_PER_RUN})) AS run"
        )
        .repartition(
            compute_num_partitions(streams.sparkSession, period, BLOCKS_PER_TASK),
            "first",
            "run",
        )
        .selectExpr(
            "first",
            "share",
            f"explode(sequence(run, least(run + {TURNS_PER_RUN}, share) - 1)) AS turn",
        )
        .selectExpr(
            "first",
            "turn",
            f"turn * {period} DIV share AS release",
            f"((turn + 1) * {period} + share - 1) DIV share AS deadline",
        )
    )
    return schedule_earliest_deadline_first(turns, ["first", "turn"]).select(
        "first", "turn", "slot"
    )
