"""Tests for pruned top-k search, checked against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df
from waypost.operators import tiles
from waypost.operators.factor_search import find_top_places
from waypost.operators.shortlist import (
    ShortlistSettings,
    find_approx_top_places,
    build_shortlist,
)


def side(spark, entity: str, factors: np.ndarray):
    return create_df(
        spark,
        enumerate(factors.tolist()),
        f"{entity}_id bigint, {entity}_factors array<float>",
    )


def brute_force(
    users: np.ndarray, places: np.ndarray, k: int, seen=frozenset()
) -> list[tuple]:
    top_k = []
    for user, scores in enumerate((users @ places.T).astype(np.float32).tolist()):
        candidates = sorted(
            (-score, place)
            for place, score in enumerate(scores)
            if (user, place) not in seen
        )
        top_k += [
            (user, rank, place, -neg_score)
            for rank, (neg_score, place) in enumerate(candidates[:k], start=1)
        ]
    return top_k


@pytest.mark.parametrize("head_size", [3, 200, 5000])
def test_exact_search_handles_ties_zero_vectors_and_few_unseen_places(
    spark, monkeypatch, head_size
):
    monkeypatch.setattr(tiles, "TILE_SIZES", {"query": 16, "item": 64})
    rng = np.random.default_rng(1)
    users = rng.integers(-2, 4, (30, 3)).astype(float)
    places = rng.integers(-3, 4, (2000, 3)).astype(float)
    users[0] = 0
    seen = {(1, place) for place in range(2000)} | {(2, place) for place in range(1996)}
    seen |= {(user, place) for user, _, place, _ in brute_force(users, places, 4)}
    actual = find_top_places(
        side(spark, "user", users),
        side(spark, "place", places),
        seen=create_df(spark, seen, "user_id bigint, place_id bigint"),
        head_size=head_size,
    )
    assert_same_rows(actual, brute_force(users, places, 10, seen))


def test_exact_search_handles_all_negative_scores(spark):
    users = -np.ones((2, 2))
    places = np.arange(1.0, 61.0).reshape(30, 2)
    assert_same_rows(
        find_top_places(
            side(spark, "user", users), side(spark, "place", places), head_size=12
        ),
        brute_force(users, places, 10),
    )


def make_random_factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2)
    return tuple(
        rng.normal(0.6, 0.3, (n, 10)).astype(np.float32).astype(float)
        for n in (200, 3000)
    )


@pytest.mark.parametrize("n_scouts", [2, 60])
def test_approximate_search_meets_recall_target(spark, n_scouts):
    users, places = make_random_factors()
    shortlist_settings = ShortlistSettings(n_scouts=n_scouts)
    actual = find_approx_top_places(
        side(spark, "user", users),
        side(spark, "place", places),
        scouting=shortlist_settings,
    ).collect()
    expected = {(user, place) for user, _, place, _ in brute_force(users, places, 10)}
    assert len(actual) == len(expected)
    assert sum((row.user_id, row.place_id) in expected for row in actual) >= 0.9 * len(
        expected
    )


def test_shortlist_prunes_candidates_and_estimates_recall(spark):
    users, places = make_random_factors()
    shortlist, recall = build_shortlist(
        side(spark, "user", users),
        side(spark, "place", places),
        10,
        ShortlistSettings(n_scouts=60),
    )
    shortlist_ids = {row.place_id for row in shortlist.collect()}
    assert len(shortlist_ids) < len(places) / 10
    assert recall == pytest.approx(
        np.mean(
            [place in shortlist_ids for *_, place, _ in brute_force(users, places, 10)]
        ),
        abs=0.02,
    )
