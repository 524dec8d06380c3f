"""Tests for shuffle behaviour when publishing recommendations with a large catalogue."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows, recorded_plans, settings
from waypost.operators import joins, serving
from waypost.plans.outputs import Outputs
from waypost.plans.recommend import publish_candidates


@pytest.fixture
def candidates(spark):
    return spark.range(600).selectExpr(
        "id DIV 12 AS user_id", "id % 17 AS place_id", "double(id % 7) AS score"
    )


@pytest.fixture
def places(spark):
    return spark.range(1, 200).selectExpr(
        "id AS place_id", *(f"'{name} ' || id AS {name}" for name in serving.DETAILS)
    )


def test_details_are_broadcast_joined_after_single_shuffle(
    spark, candidates, places, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        publish_candidates(candidates, places, Outputs(spark, tmp_path))
    plan_nodes = re.findall(r"\w+Join|Exchange hashpartitioning\(\w+", plans[-1])
    assert plan_nodes == ["BroadcastHashJoin", "Exchange hashpartitioning(user_id"]


@pytest.mark.parametrize("max_rows", [0, 20])
def test_recommendations_are_complete_with_either_join_strategy(
    spark, candidates, places, tmp_path, monkeypatch, max_rows
):
    outputs = Outputs(spark, tmp_path)
    expected = serving.with_details(serving.select_top_candidates(candidates), places)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(serving, "ENTRIES_PER_TASK", 70)
    assert publish_candidates(candidates, places, outputs) == 50
    assert_same_rows(outputs.recommendations.entries(), expected)
    assert len(outputs.recommendations.lookup(7)) == 10
