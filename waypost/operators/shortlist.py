"""Approximate top-k places per user, at a cost that grows with users plus places rather than their product.

Few places appear in any user's top k, and similar users share them. An exact search over a sample
of users therefore yields a shortlist of candidates, against which all users are then scored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.draws import DEFAULT_SEED, SeededRandom
from waypost.operators.factor_search import DEFAULT_TOP_K, find_top_places
from waypost.operators.joins import broadcast_if_few_rows
from waypost.workspace import compute_num_partitions, checkpoint_with_metrics

log = logging.getLogger(__name__)

SAMPLED_USERS_PER_TASK = 10_000
SAMPLE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ShortlistSettings:
    """Initial sample size (``n_scouts``), places per sampled user as a multiple of k (``depth``) and minimum recall."""

    n_scouts: int = 250
    depth: int = 2
    min_recall: float = 0.98
    seed: int = DEFAULT_SEED


DEFAULT_SHORTLIST_SETTINGS = ShortlistSettings()


def find_approx_top_places(
    users: DataFrame,
    places: DataFrame,
    k: int = DEFAULT_TOP_K,
    scouting: ShortlistSettings = DEFAULT_SHORTLIST_SETTINGS,
) -> DataFrame:
    """Run ``find_top_places`` on a shortlist, growing the sample until it meets ``min_recall`` or covers all users."""
    n_users = users.count()
    while True:
        shortlisted, recall = build_shortlist(users, places, k, scouting)
        log.info(
            "%d scouts found an estimated %.1f%% of the exact lists",
            scouting.n_scouts,
            100 * recall,
        )
        if recall >= scouting.min_recall or scouting.n_scouts >= n_users:
            return find_top_places(users, shortlisted, k)
        scouting = replace(scouting, n_scouts=scouting.n_scouts * SAMPLE_GROWTH_FACTOR)


def build_shortlist(
    users: DataFrame, places: DataFrame, k: int, scouting: ShortlistSettings
) -> tuple[DataFrame, float]:
    """Return the places retrieved for any sampled user, and their estimated recall at ``k`` over all users.

    Users are sampled at random, so each can be treated as held out from the rest. The share of their top
    ``k`` places also retrieved for another sampled user is therefore an unbiased leave-one-out estimate.
    """
    random_key = SeededRandom(scouting.seed, ("user_id",)).uniform("scout")
    n_partitions = compute_num_partitions(
        users.sparkSession, scouting.n_scouts, SAMPLED_USERS_PER_TASK
    )
    sampled_users = (
        users.orderBy(random_key, "user_id")
        .limit(scouting.n_scouts)
        .repartition(n_partitions)
    )
    results_by_place = find_top_places(
        sampled_users, places, k * scouting.depth
    ).groupBy("place_id")
    candidates, metrics = checkpoint_with_metrics(
        results_by_place.agg(
            F.count("*").alias("n_reports"),
            F.count_if(F.col("rank") <= k).alias("n_best"),
        ),
        size=F.count("*"),
        recall=F.expr("coalesce(sum(if(n_reports > 1, n_best, 0)) / sum(n_best), 0)"),
    )
    return (
        places.join(
            broadcast_if_few_rows(candidates, metrics["size"]), "place_id", "left_semi"
        ),
        metrics["recall"],
    )
