"""Tests for the rating model's fit, prediction quality and published recommendations."""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, read_valid_ratings
from waypost.operators.factorisation import ModelSettings, train
from waypost.plans.outputs import Outputs
from waypost.plans.recommend import recommend_places, train_and_save
from waypost.queries import stages
from waypost.schemas import RATING_VALUES_SCHEMA
from waypost.sources.tables import read_table, get_table_path


def get_factor_matrix(factors, side: str) -> pd.DataFrame:
    factors_pdf = factors.where(F.col("side") == side).toPandas()
    return pd.DataFrame(
        factors_pdf.factors.tolist(), index=factors_pdf.entity_id, dtype=float
    ).sort_index()


def refit_factors(
    fixed_factors: pd.DataFrame, ratings: pd.DataFrame, target_col: str, fixed_col: str
) -> pd.DataFrame:
    refitted = {}
    for entity_id, group in ratings.groupby(target_col):
        features = fixed_factors.loc[group[fixed_col]].to_numpy()
        refitted[entity_id] = np.linalg.solve(
            features.T @ features + 0.1 * len(group) * np.eye(10),
            features.T @ group.rating,
        )
    return pd.DataFrame(refitted).T


def compute_rmse_and_loss(
    user_factors: pd.DataFrame, place_factors: pd.DataFrame, ratings: pd.DataFrame
) -> tuple[float, float]:
    user_vectors = user_factors.loc[ratings.user_id].to_numpy()
    place_vectors = place_factors.loc[ratings.place_id].to_numpy()
    squared_errors = ((user_vectors * place_vectors).sum(axis=1) - ratings.rating) ** 2
    return squared_errors.mean() ** 0.5, squared_errors.sum() + 0.1 * (
        (user_vectors**2).sum() + (place_vectors**2).sum()
    )


def assert_converged(factors, ratings: pd.DataFrame) -> None:
    user_factors = get_factor_matrix(factors, "user")
    place_factors = get_factor_matrix(factors, "place")
    counts = [
        (side, i, n)
        for side in ("user", "place")
        for i, n in ratings[f"{side}_id"].value_counts().items()
    ]
    rmse, loss = compute_rmse_and_loss(user_factors, place_factors, ratings)
    assert_same_rows(factors.drop("factors"), counts)
    assert rmse <= 0.6 * ratings.rating.std()
    assert (
        compute_rmse_and_loss(
            refit_factors(place_factors, ratings, "user_id", "place_id"),
            place_factors,
            ratings,
        )[1]
        > 0.98 * loss
    )
    assert (
        compute_rmse_and_loss(
            user_factors,
            refit_factors(user_factors, ratings, "place_id", "user_id"),
            ratings,
        )[1]
        > 0.98 * loss
    )


def assert_top_k_recommendations(
    entries,
    user_factors: pd.DataFrame,
    place_factors: pd.DataFrame,
    seen: pd.DataFrame | None = None,
) -> None:
    scores = (
        (user_factors @ place_factors.T)
        .astype("float32")
        .rename_axis(index="user_id", columns="place_id")
        .stack()
    )
    if seen is not None:
        scores = scores[
            ~scores.index.isin(pd.MultiIndex.from_frame(seen[["user_id", "place_id"]]))
        ]
    expected = (
        scores.sort_values(ascending=False, kind="stable")
        .groupby("user_id")
        .head(10)
        .reset_index(name="pred_rating")
    )
    expected = expected.assign(
        rank=expected.groupby("user_id").cumcount() + 1
    ).sort_values(["user_id", "rank"])
    actual = entries.toPandas().sort_values(["user_id", "rank"])
    exact_match_cols = ["user_id", "rank", "place_id"]
    assert (
        actual[exact_match_cols].values.tolist()
        == expected[exact_match_cols].values.tolist()
    )
    assert np.allclose(actual.pred_rating, expected.pred_rating, atol=1e-5)


def split(ratings: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_held_out = ratings.rated_at >= ratings.rated_at.max().normalize() - pd.Timedelta(
        days=13
    )
    return ratings[~is_held_out], ratings[is_held_out]


def drop_cold_start_ratings(
    training: pd.DataFrame, ratings: pd.DataFrame
) -> pd.DataFrame:
    return ratings[
        ratings.user_id.isin(training.user_id)
        & ratings.place_id.isin(training.place_id)
    ]


def test_training_preserves_64_bit_ids(spark):
    ids = [*range(0, 80, 8), -1, -(2**63), 2**31 - 1, 2**31, 2**63 - 2, 2**63 - 1]
    factors = train(
        create_df(spark, [(i, i, 3.0) for i in ids], RATING_VALUES_SCHEMA),
        ModelSettings(iterations=1),
    ).factors
    assert_same_rows(
        factors.drop("factors"),
        [(side, i, 1) for side in ("user", "place") for i in ids],
    )


def test_saved_model_preserves_settings_and_is_reproducible_from_seed(
    spark, odd_dir, tmp_path
):
    settings = ModelSettings(n_factors=3, iterations=2, regularisation=0.3, seed=5)
    ratings = read_table(spark, odd_dir, "ratings")
    saved = train_and_save(ratings, Outputs(spark, tmp_path), settings)
    retrained = train(ratings.orderBy(F.rand(1)).repartition(3), settings)
    assert saved.settings == settings
    assert np.allclose(
        get_factor_matrix(saved.factors, "place"),
        get_factor_matrix(retrained.factors, "place"),
        atol=1e-5,
    )


@pytest.mark.parametrize("unseen_only", [False, True])
def test_published_recommendations_match_saved_model_top_k(
    spark, odd_dir, tmp_path, unseen_only
):
    outputs = Outputs(spark, tmp_path)
    ratings = read_valid_ratings(odd_dir)
    user_count = recommend_places(
        get_table_path(odd_dir, "ratings"),
        get_table_path(odd_dir, "places"),
        outputs,
        unseen_only=unseen_only,
    )
    factors = outputs.model.load().factors
    assert user_count == len(outputs.recommendations.read().collect())
    assert_top_k_recommendations(
        outputs.recommendations.entries(),
        get_factor_matrix(factors, "user"),
        get_factor_matrix(factors, "place"),
        ratings if unseen_only else None,
    )


def compute_lift_over_mean(
    recommendations: pd.DataFrame, ratings: pd.DataFrame
) -> float:
    return (
        ratings.groupby("place_id").rating.mean()[recommendations.place_id].mean()
        - ratings.rating.mean()
    )


def test_published_recommendations_beat_mean_rating_and_are_personalised(
    spark, small_dir
):
    recommendations = stages.recommend_places(spark, small_dir).toPandas()
    assert compute_lift_over_mean(recommendations, read_valid_ratings(small_dir)) >= 0.5
    assert (
        recommendations.groupby("user_id").place_id.agg(frozenset).nunique()
        > recommendations.user_id.nunique() / 2
    )


def reference_blend(
    factors, data_dir: str, type_discount: float = 0.93, name_discount: float = 0.5
) -> list[tuple]:
    """Compute each traveller's expected blended recommendations by scoring the entire catalogue."""
    catalogue = (
        pd.read_parquet(get_table_path(data_dir, "places"))
        .sort_values("place_id")
        .set_index("place_id")
    )
    travellers = pd.read_parquet(get_table_path(data_dir, "travellers"))
    ratings = read_valid_ratings(data_dir)
    predictions = (
        get_factor_matrix(factors, "user") @ get_factor_matrix(factors, "place").T
    )
    predictions = (
        predictions.reindex(index=travellers.user_id, columns=catalogue.index)
        .fillna(3)
        .to_numpy()
    )
    tags = catalogue.tags.fillna("").str.get_dummies(" ").to_numpy()
    type_codes = pd.factorize(catalogue.place_type)[0]
    name_codes = pd.factorize(catalogue.place_name)[0]
    expected = []
    for (user, home_district, preferred_types), user_predictions in zip(
        travellers.itertuples(index=False), predictions
    ):
        user_ratings = ratings[ratings.user_id == user]
        tag_profile = tags[
            catalogue.index.isin(user_ratings.place_id[user_ratings.rating >= 4])
        ].sum(axis=0)
        cosine = (
            tags
            @ tag_profile
            / np.maximum(np.linalg.norm(tag_profile) * np.sqrt(tags.sum(axis=1)), 1)
        )
        is_preferred = catalogue.place_type.isin(
            [] if preferred_types is None else preferred_types.split("|")
        )
        weight = (
            1
            + 3 * is_preferred
            + 2 * (catalogue.district == home_district)
            + (catalogue.grade == "A")
        ).to_numpy()
        score = (
            0.6 * np.clip((user_predictions - 1) / 4, 0, 1)
            + 0.2 * cosine
            + 0.2 * weight / 7
        ).round(12)
        is_rated = catalogue.index.isin(user_ratings.place_id)
        type_counts, name_counts = Counter(), Counter()
        for place in np.lexsort((-score, is_rated)).tolist():
            score[place] *= (
                type_discount ** type_counts[type_codes[place]]
                * name_discount ** name_counts[name_codes[place]]
            )
            type_counts[type_codes[place]] += 1
            name_counts[name_codes[place]] += int(name_codes[place] >= 0)
        top_indices = np.lexsort((-score, is_rated))[:10]
        expected += [
            (user, rank, catalogue.index[i].item(), score[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return expected
