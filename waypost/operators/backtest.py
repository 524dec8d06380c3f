"""Backtest recommenders against a holdout of the most recent ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.ratings import is_like
from waypost.operators.affinity import top_places_by_affinity
from waypost.operators.content import recommend_by_tags
from waypost.operators.evaluation import split_by_time
from waypost.operators.factor_search import DEFAULT_TOP_K
from waypost.operators.factorisation import DEFAULT_MODEL_SETTINGS, ModelSettings, train
from waypost.operators.recommending import recommend
from waypost.operators.serving import fill_with_popular, compute_ranking_metrics
from waypost.schemas import RECOMMENDATION_ENTRIES_SCHEMA
from waypost.workspace import map_concurrently, pin

METRICS = ("precision", "recall", "ndcg")


def compare_recommenders(
    ratings: DataFrame,
    travellers: DataFrame,
    places: DataFrame,
    k: int = DEFAULT_TOP_K,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Compute mean precision, recall and NDCG for each ``recommender`` against likes in the holdout period.

    Recommendations use only the ratings in the training split. All means are taken over the same
    ``n_users``, the travellers with a held-out like. A recommender scores 0 for users not counted
    in its ``n_served``, so it cannot inflate its metrics by serving only the easy cases.
    """
    spark = ratings.sparkSession
    train_ratings, holdout_ratings = split_by_time(ratings)
    likes = pin(
        holdout_ratings.filter(is_like())
        .join(travellers, "user_id", "left_semi")
        .select("user_id", "place_id", "rating")
    )
    n_users = F.lit(likes.select("user_id").distinct().count()).cast("bigint")
    empty_recommendations = spark.createDataFrame(
        [], RECOMMENDATION_ENTRIES_SCHEMA
    ).limit(0)
    recommenders = {
        "rating_model": lambda: recommend(train(train_ratings, settings), k),
        "liked_tags": lambda: recommend_by_tags(travellers, train_ratings, places, k),
        "stated_preferences": lambda: top_places_by_affinity(travellers, places, k),
        "popular_near_home": lambda: fill_with_popular(
            travellers, empty_recommendations, train_ratings, places, k
        ),
    }

    def evaluate_recommender(name: str) -> DataFrame:
        metric_cols = [f"{metric}_at_{k}" for metric in METRICS]
        means = [
            F.try_divide(F.coalesce(F.sum(column), F.lit(0.0)), n_users).alias(column)
            for column in metric_cols
        ]
        counts = [n_users.alias("n_users"), F.count("*").alias("n_served")]
        return pin(
            compute_ranking_metrics(recommenders[name](), likes, k).agg(
                F.lit(name).alias("recommender"), *counts, *means
            )
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, evaluate_recommender, recommenders)
    )
