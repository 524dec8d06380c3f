"""Tests for broadcast size checks and connected components."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_df
from waypost.operators import components, joins
from waypost.operators.components import connected_components
from waypost.operators.tiles import Tiling


def test_few_large_rows_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(
        spark.range(10).selectExpr("id", "'short' AS text", "string(NULL) AS nothing")
    )
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("repeat('é', 60) AS text")
    )
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("array_repeat('tag', 60) AS tags")
    )


@pytest.mark.parametrize("edges_for_one_task", [0, 5, 1000])
def test_connected_components_of_chain_star_and_pair(
    spark, monkeypatch, edges_for_one_task
):
    monkeypatch.setattr(components, "EDGES_FOR_ONE_TASK", edges_for_one_task)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(201, 200)]
    )
    expected = (
        [(n, 0) for n in range(61)]
        + [(n, 100) for n in range(100, 140)]
        + [(200, 200), (201, 200)]
    )
    assert_same_rows(
        connected_components(create_df(spark, edges, "node bigint, other bigint")),
        expected,
    )
