"""Tests that synthetic users and ratings follow their specified distributions and are reproducible."""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import pytest

from tests.support import assert_same_rows, create_df, run_sql
from waypost.operators import sampling
from waypost.queries import audience
from waypost.queries.sql_parts import WEIGHT
from waypost.schemas import PLACES_SCHEMA
from waypost.sources.tables import read_table


def assert_counts_within_tolerance(observed: Counter, expected: dict) -> None:
    assert set(observed) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(observed[outcome] - mean) <= 3 + 4 * math.sqrt(mean), outcome


def test_users_are_uniform_over_districts_and_type_pairs(spark):
    places = [{"district": "Hot", "place_type": "a"}] * 50 + [
        {"district": d, "place_type": t}
        for d, t in (("", "b"), ("N/A", "c"), ("Hot", None))
    ]
    users = sampling.sample_users(
        create_df(spark, places, PLACES_SCHEMA), 3000
    ).collect()
    assert sorted(user.user_id for user in users) == list(range(1, 3001))
    assert_counts_within_tolerance(
        Counter(user.home_district for user in users),
        dict.fromkeys(["Hot", "", "N/A"], 1000),
    )
    pairs = ["a|b", "a|c", "b|a", "b|c", "c|a", "c|b"]
    assert_counts_within_tolerance(
        Counter(user.preferred_types for user in users), dict.fromkeys(pairs, 500)
    )


@pytest.mark.parametrize(("only_type", "expected"), [("Inns", "Inns"), (None, "")])
def test_sample_users_handles_fewer_than_two_types(spark, only_type, expected):
    places = create_df(
        spark, [{"district": "Kel", "place_type": only_type}], PLACES_SCHEMA
    )
    assert_same_rows(
        sampling.sample_users(places, 2), [(1, "Kel", expected), (2, "Kel", expected)]
    )


def test_sample_sizes_scale_stepwise_with_place_count():
    defaults = sampling.DEFAULT_SAMPLING_SETTINGS
    sizes = [(defaults.n_users(n), defaults.n_ratings(n)) for n in (0, 1, 1500, 1501)]
    assert sizes == [(0, 0), (300, 5000), (300, 5000), (600, 10_000)]


def test_ratings_follow_exact_rejection_sampling_distribution(spark, odd_dir):
    _, pairs = run_sql(
        f"SELECT user_id, place_id, {WEIGHT} FROM travellers, places", odd_dir
    )
    weights = {(user, place): weight for user, place, weight in pairs}
    users = {user for user, _ in weights}
    samples = audience.sample_ratings(spark, odd_dir).collect()
    assert sorted(row.draw_id for row in samples) == list(range(1, 5001))
    assert all(
        row.weight == (1 if row.is_fallback else weights[row.user_id, row.place_id])
        for row in samples
    )

    expected_per_user = len(samples) / len(users)
    expected_by_weight = Counter()
    for user in users:
        user_weights = [
            weight for (rater, _), weight in weights.items() if rater == user
        ]
        fallback_probability = (1 - sum(user_weights) / len(user_weights) / 7) ** 8
        expected_by_weight[1, True] += expected_per_user * fallback_probability
        for weight in user_weights:
            expected_by_weight[weight, False] += (
                expected_per_user
                * (1 - fallback_probability)
                * weight
                / sum(user_weights)
            )
    assert_counts_within_tolerance(
        Counter(row.user_id for row in samples), dict.fromkeys(users, expected_per_user)
    )
    assert_counts_within_tolerance(
        Counter((row.weight, row.is_fallback) for row in samples), expected_by_weight
    )

    expected_by_rating = Counter()
    for (weight, _), count in expected_by_weight.items():
        cdf = NormalDist(2.5 + 0.4 * weight, 0.6).cdf
        for rating in (step / 2 for step in range(2, 11)):
            probability = (cdf(rating + 0.25) if rating < 5 else 1) - (
                cdf(rating - 0.25) if rating > 1 else 0
            )
            expected_by_rating[weight, rating] += count * probability
    assert_counts_within_tolerance(
        Counter((row.weight, row.rating) for row in samples), expected_by_rating
    )


def test_different_seeds_produce_different_users(spark, tiny_dir):
    places = read_table(spark, tiny_dir, "places")
    assert set(sampling.sample_users(places, 50, seed=1).collect()) != set(
        sampling.sample_users(places, 50, seed=2).collect()
    )
