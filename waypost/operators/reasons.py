"""Generate 'because you liked' explanations for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.ratings import is_like
from waypost.operators.joins import join_skew_aware
from waypost.operators.similarity import (
    MIN_SHARED_RATERS,
    rounded_similarity,
    with_rater_similarity,
)
from waypost.workspace import checkpoint_all


def explain_entries(
    entries: DataFrame,
    ratings: DataFrame,
    places: DataFrame,
    min_shared: int = MIN_SHARED_RATERS,
) -> DataFrame:
    """Explain each recommendation with the user's liked catalogue place that is most similar by rater overlap.

    Ties are broken by ascending ID. The explanation is null if no liked place shares at least ``min_shared`` raters.
    Every like is scored, but recommendation lists are short, so the number of pairs is linear in the number of likes.
    """
    raw_likes = ratings.filter(is_like()).select("user_id", "place_id")
    likes = join_skew_aware(
        raw_likes.distinct(),
        places.select("place_id"),
        "place_id",
        "left_semi",
        source=raw_likes,
    )
    entries, likes = checkpoint_all(
        entries.select("user_id", "rank", "place_id"),
        likes.select("user_id", "place_id"),
    )

    candidates = join_skew_aware(
        likes.withColumnRenamed("place_id", "other_place_id"),
        entries,
        "user_id",
        source=likes,
    )
    sort_key = F.struct(
        (-rounded_similarity()).alias("falling"),
        "other_place_id",
        "n_shared",
        "similarity",
    )
    best_reasons = (
        with_rater_similarity(candidates, ratings, min_shared)
        .groupBy("user_id", "rank")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "user_id",
            "rank",
            "best.other_place_id AS reason_place_id",
            "best.n_shared",
            "best.similarity",
        )
    )
    place_names = places.selectExpr(
        "place_id AS reason_place_id", "place_name AS reason_name"
    )
    explained = entries.join(
        join_skew_aware(best_reasons, place_names, "reason_place_id"),
        ["user_id", "rank"],
        "left",
    )
    return explained.select(
        *entries.columns, *place_names.columns, "n_shared", "similarity"
    )
