"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import current_plan, get_executed_plan, recorded_plans, settings
from waypost.operators import joins, rating_stats, serving, tiles, validation
from waypost.queries import all_queries
from waypost.sources.tables import read_tables

QUERIES = all_queries()

# Disable automatic broadcast joins, and disable AQE so partitions are not coalesced or split at runtime.
FORCE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

JOINS_ON_PLACE = {
    "visitor_flows": rating_stats.visitor_flows,
    "rating_status": validation.with_rating_status,
    "estimate_raters": lambda ratings, _, places: rating_stats.estimate_raters(
        ratings, places
    ),
    "list_details": lambda ratings, _, places: serving.with_details(
        ratings.selectExpr("user_id", "1 AS rank", "place_id", "rating AS pred_rating"),
        places,
    ),
}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("type_distribution", ["place_type"]),
        ("tag_frequency", ["tags"]),
        ("district_summary", ["place_type", "grade", "district"]),
        ("dashboard_kpis", ["place_type", "district"]),
        ("chart_series", ["place_type", "district", "tags"]),
        ("assign_place_ids", ["place_name", "address"]),
        ("approx_most_rated_places", ["user_id", "place_id", "rating"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, tiny_dir, name, columns):
    with recorded_plans() as plans:
        plans.append(get_executed_plan(QUERIES[name](spark, tiny_dir)))
    scans = re.findall(r"ReadSchema: struct<(.*?)>", "\n".join(plans))
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [columns]


def test_rating_range_filter_is_pushed_down(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["best_rated_places"](spark, tiny_dir))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(rating,1.0\), LessThanOrEqual\(rating,5.0\)",
        plan,
    )


@pytest.mark.parametrize("name", ["clean_place_fields", "derive_city", "derive_tags"])
def test_row_cleaning_avoids_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(QUERIES[name](spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "name", ["assign_place_ids", "list_users", "distinct_domains", "district_summary"]
)
def test_row_numbering_avoids_single_partition_shuffle(spark, tiny_dir, name):
    with recorded_plans() as plans:
        plans.append(get_executed_plan(QUERIES[name](spark, tiny_dir)))
    assert "rangepartitioning" in plans[0]
    assert "SinglePartition" not in "".join(plans)


def test_top_k_limit_is_applied_before_shuffle(spark, tiny_dir):
    (candidates,) = read_tables(spark, tiny_dir, "candidate_scores")
    plan = get_executed_plan(serving.select_top_candidates(candidates))
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\d+L, \d+\).*\n.*WindowGroupLimit .*, 10, Partial",
        plan,
    )


def test_sampling_and_tiling_do_not_broadcast_long_strings(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5)
    monkeypatch.setattr(tiles, "TILE_SIZES", {"query": 1, "item": 1})
    df = spark.range(4).selectExpr(
        "'a long name ' || id % 2 AS g", "id AS query", "id AS item"
    )
    with settings(spark, FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        samples = [
            QUERIES[name](spark, odd_dir) for name in ("sample_users", "sample_ratings")
        ]
        assert "Broadcast" not in "".join(
            map(current_plan, [*samples, tiles.Tiling(df, df, ["g"]).route(df)])
        )
