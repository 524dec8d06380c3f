"""Tests for recommendation explanations against hand-computed results."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_df
from waypost.operators import similarity
from waypost.operators.reasons import explain_entries
from waypost.schemas import (
    RECOMMENDATION_ENTRIES_SCHEMA,
    PLACES_SCHEMA,
    RATING_VALUES_SCHEMA,
)


@pytest.mark.parametrize(
    "prolific_from",
    [1, 6, 1_000],
    ids=["all prolific", "some prolific", "none prolific"],
)
def test_explanation_uses_most_similar_other_liked_place_in_catalogue(
    spark, monkeypatch, prolific_from
):
    monkeypatch.setattr(similarity, "PROLIFIC_FROM", prolific_from)
    other_raters = {
        10: [2, 3],
        11: [4],
        19: [2, 3],
        20: [2, 3],
        21: [2, 3],
        22: [2, 3],
        23: [2, 3, 4, 5],
    }
    ratings = [
        (user, place, 2.0) for place, users in other_raters.items() for user in users
    ]
    # Place 19 is below the like threshold, 20 is missing from the catalogue, 21 ties with 22,
    # and 23 has additional raters that lower its similarity.
    ratings += [
        (1, 19, 3.5),
        (1, 20, 5.0),
        (1, 21, 1.0),
        (1, 21, 4.0),
        (1, 22, 5.0),
        (1, 23, 5.0),
        (1, 11, 9.0),
    ]
    places = [
        {"place_id": 21},
        *(
            {"place_id": place, "place_name": f"Place {place}"}
            for place in (11, 19, 22, 23)
        ),
    ]
    entries = [(1, 1, 10, 5.0), (1, 2, 21, 4.0), (1, 3, 11, 3.0), (2, 1, 10, 5.0)]

    explanations = explain_entries(
        create_df(spark, entries, RECOMMENDATION_ENTRIES_SCHEMA),
        create_df(spark, ratings, RATING_VALUES_SCHEMA),
        create_df(spark, places, PLACES_SCHEMA),
    )
    expected = [
        (1, 1, 10, 21, None, 2, 2 / 6**0.5),
        (1, 2, 21, 22, "Place 22", 3, 1.0),
        (1, 3, 11, None, None, None, None),
        (2, 1, 10, None, None, None, None),
    ]
    assert_same_rows(explanations, expected)
