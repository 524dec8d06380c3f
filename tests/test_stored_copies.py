"""Tests for the intermediate data that the recommenders checkpoint to disk."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.support import assert_same_rows, create_df
from waypost.operators.factor_search import find_top_places
from waypost.operators.factorisation import ModelSettings, train
from waypost.plans.outputs import Outputs
from waypost.plans.recommend import train_and_save

SMALL_MODEL_SETTINGS = ModelSettings(n_factors=2, iterations=1)


@pytest.fixture
def checkpoints(monkeypatch) -> list[ClassicDataFrame]:
    checkpointed_dfs = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_search_checkpoints_vectors_only_for_users_with_incomplete_top_k(
    spark, checkpoints
):
    users = create_df(
        spark, [(1, [1.0]), (2, [-1.0])], "user_id bigint, user_factors array<float>"
    )
    places = spark.range(1, 31).selectExpr(
        "id AS place_id", "array(float(id)) AS place_factors"
    )
    assert_same_rows(
        find_top_places(users, places, k=1, head_size=12),
        [(1, 1, 30, 30.0), (2, 1, 1, -1.0)],
    )
    assert_same_rows(
        checkpoints[0].select("user_id", "vector"), [(1, None), (2, [-1.0])]
    )


def test_train_and_save_does_not_checkpoint_factors(spark, checkpoints, tmp_path):
    ratings = spark.range(60).selectExpr(
        "id % 7 AS user_id", "id % 9 AS place_id", "1D + id % 5 AS rating"
    )
    saved_model = train_and_save(
        ratings, Outputs(spark, tmp_path), SMALL_MODEL_SETTINGS
    )
    assert not any("factors" in df.columns for df in checkpoints)
    assert_same_rows(saved_model.factors, train(ratings, SMALL_MODEL_SETTINGS).factors)
