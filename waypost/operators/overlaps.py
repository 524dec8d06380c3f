"""Count the users who rated each pair of places, as a sparse matrix product that avoids shuffling a row per pair.

Each place has a ``slot``, its index in ascending order of popularity. For each of its raters, a
place receives an array of the more popular places that the user also rated. Each pair is therefore
counted once, under its less popular place, and no data is shuffled to the most popular place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.kernels import count_partners
from waypost.schemas import LONG, struct_of
from waypost.workspace import compute_num_partitions

HISTORY_PART = 1_000
PARTNERS_PER_BUCKET = 1_000_000
MAX_PARTNERS_PER_PLACE = 16_000_000
BUCKETS_PER_TASK = 16
OVERLAPS = struct_of(slot=LONG, other_slot=LONG, n_users=LONG)


def count_history_chunks(n_places: Column) -> Column:
    """Return the number of chunks to split a user's history into, so that array sizes stay bounded."""
    return F.ceil(n_places / HISTORY_PART)


def overflows_bucket(n_chunks: Column, n_more_popular: Column) -> Column:
    """Return whether a place whose raters have ``n_chunks`` in total could exceed a bucket's capacity."""
    return (
        n_chunks * F.least(n_more_popular, F.lit(HISTORY_PART)) > MAX_PARTNERS_PER_PLACE
    )


def partner_lists(visits: DataFrame) -> DataFrame:
    """Return each visit's ``partners``: the same user's higher slots, as one array per history chunk.

    ``visits`` holds distinct pairs of ``user_id`` and ``slot``, with the user's chunk count in ``parts``.
    The place's ``needed`` and ``is_hot`` columns are passed through. A user with several chunks is
    distributed over a square grid of tiles, each of which pairs one chunk with another.
    """
    row_tiles = "sequence(part * parts, (part + 1) * parts - 1)"
    column_tiles = "sequence(part, parts * parts - 1, parts)"
    histories = (
        visits.withColumn("part", F.expr("pmod(xxhash64(slot), parts)"))
        .withColumn(
            "tile",
            F.expr(
                f"explode(if(parts = 1, array(0L), array_union({row_tiles}, {column_tiles})))"
            ),
        )
        .groupBy("user_id", "tile")
        .agg(
            F.expr(
                "collect_list(struct(slot, needed, is_hot)) FILTER (WHERE tile DIV parts = part) AS owners"
            ),
            F.expr("collect_list(slot) FILTER (WHERE tile % parts = part) AS history"),
            F.expr("max(slot) FILTER (WHERE tile % parts = part) AS highest"),
        )
    )
    return (
        histories.selectExpr("inline(owners)", "history", "highest")
        .filter("slot < highest")
        .selectExpr(
            "slot",
            "needed",
            "is_hot",
            "filter(history, other -> other > slot) AS partners",
        )
    )


def count_bucketed_overlaps(
    partner_lists_df: DataFrame, n_partners: float
) -> DataFrame:
    """Compute ``OVERLAPS`` rows from partner lists with about ``n_partners`` elements in total.

    All lists of a place go to the same bucket, so its counts are final there. Most counts fall below
    the place's ``needed`` threshold and are dropped within the task.
    """
    n_partitions = compute_num_partitions(
        partner_lists_df.sparkSession,
        math.ceil(n_partners / PARTNERS_PER_BUCKET),
        BUCKETS_PER_TASK,
    )
    bucketed = partner_lists_df.withColumn(
        "bucket", F.col("slot") % (n_partitions * BUCKETS_PER_TASK)
    )
    return (
        bucketed.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_partners, OVERLAPS)
    )


def count_hot_overlaps(partner_lists_df: DataFrame) -> DataFrame:
    """Compute ``OVERLAPS`` rows for hot places. Few places are hotter, so partial aggregation shrinks the shuffle."""
    partners = partner_lists_df.select(
        "slot", F.explode("partners").alias("other_slot")
    )
    return partners.groupBy("slot", "other_slot").agg(F.count("*").alias("n_users"))
