"""Tests for SCD Type 2 listing history, checked against hand-computed results. The listings are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import assert_same_rows, create_df
from waypost.operators.history import place_history
from waypost.schemas import DATED_RATINGS_SCHEMA, PLACE_UPDATES_SCHEMA, PLACES_SCHEMA

INN = {"place_name": "Inn", "place_type": "Inns", "district": "North", "grade": "A"}
OUTPUT_COLUMNS = (
    "place_id",
    "version",
    "grade",
    "is_closed",
    "valid_from",
    "valid_to",
    "n_ratings",
    "mean_rating",
)


def day(day_offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=day_offset)


def update(update_id: int, day_offset: float, **overrides: object) -> dict:
    return {**INN, "update_id": update_id, "changed_at": day(day_offset), **overrides}


def build_history(spark, places: list[dict], updates: list[dict], ratings: list[tuple]):
    inputs = (
        create_df(spark, places, PLACES_SCHEMA),
        create_df(spark, updates, PLACE_UPDATES_SCHEMA),
        create_df(spark, ratings, DATED_RATINGS_SCHEMA),
    )
    return place_history(*inputs).select(*OUTPUT_COLUMNS)


def test_history_skips_no_op_updates_and_assigns_boundary_ratings_to_new_version(spark):
    places = [
        {**INN, "place_id": 1},
        {**INN, "place_id": 2, "grade": "C"},
        {**INN, "place_id": 3, "address": "Far"},
    ]
    updates = [
        update(6, 30, grade="B", is_closed=True),
        update(1, 10, place_name=" Inn "),
        update(3, 20, grade="B"),
        update(3, 20, grade="B"),
        update(2, 20, grade="C"),
        update(4, 25, grade="B", division="Untracked", is_closed=False),
        update(7, 5, place_name=None, grade=None, is_closed=True),
    ]
    ratings = [
        (1, 1, 2.0, day(0)),
        (1, 1, 3.0, day(19)),
        (1, 1, 4.0, day(20)),
        (1, 1, 4.0, day(20)),
    ]
    ratings += [(1, 1, 1.0, day(30)), (1, 3, 5.0, day(1)), (1, 9, 5.0, day(1))]
    ratings += [(1, 3, 1.0, None), (None, 3, 1.0, day(1)), (1, 3, 6.0, day(1))]
    expected = [
        (1, 1, "A", False, None, day(20), 2, 2.5),
        (1, 2, "B", False, day(20), day(30), 2, 4.0),
        (1, 3, "B", True, day(30), None, 1, 1.0),
        (2, 1, "C", False, None, day(10), 0, None),
        (2, 2, "A", False, day(10), day(20), 0, None),
        (2, 3, "B", False, day(20), day(30), 0, None),
        (2, 4, "B", True, day(30), None, 0, None),
        (3, 1, "A", False, None, None, 1, 5.0),
        (None, 1, "Unrated", True, day(5), None, 0, None),
    ]
    assert_same_rows(build_history(spark, places, updates, ratings), expected)
