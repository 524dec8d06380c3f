"""Tests that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import read_valid_ratings, write_tables
from waypost.queries import audience


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Write a dataset with too many distinct users and places for any of the sketches to be exact."""
    rng = np.random.default_rng(3)
    place_ids = np.where(
        rng.random(300_000) < 0.6,
        rng.zipf(1.3, 300_000) % 150_000,
        rng.integers(150_000, size=300_000),
    )
    ratings = zip(
        rng.integers(2**40, size=len(place_ids)).tolist(),
        place_ids.tolist(),
        [3.0] * len(place_ids),
    )
    places = [
        {
            "place_id": i,
            "place_type": [None, "Inns"][i % 2],
            "district": f"d{min(i % 9, 2)}",
        }
        for i in range(150_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long-tail"), ratings=ratings, places=places
    )


@pytest.fixture(params=["small_dir", "odd_dir", "long_tail_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_raters_per_district(spark, data_dir):
    users_by_district = (
        read_valid_ratings(data_dir)
        .merge(pd.read_parquet(f"{data_dir}/places.parquet"))
        .groupby("district")
        .user_id
    )
    actual = (
        audience.approx_raters_per_district(spark, data_dir)
        .toPandas()
        .set_index("district")
        .sort_index()
    )
    assert actual.n_ratings.to_dict() == users_by_district.size().to_dict()
    assert (
        (actual.approx_users - users_by_district.nunique()).abs()
        <= np.maximum(0.05 * users_by_district.nunique(), 2)
    ).all()


def test_popularity_quantiles(spark, data_dir):
    places = pd.read_parquet(f"{data_dir}/places.parquet")
    counts = places.place_id.map(
        read_valid_ratings(data_dir).place_id.value_counts()
    ).fillna(0)
    actual = audience.approx_popularity_quantiles(spark, data_dir).collect()
    assert {(row.place_type, row.percentile) for row in actual} == {
        (t, p) for t in set(places.place_type) for p in (10, 50, 90, 99)
    }
    for row in actual:
        counts_for_type = counts[places.place_type.isin([row.place_type])]
        assert row.n_places == len(counts_for_type)
        assert (counts_for_type == row.approx_ratings).any()
        assert (
            100 * (counts_for_type < row.approx_ratings).mean() - 0.5
            <= row.percentile
            <= 100 * (counts_for_type <= row.approx_ratings).mean() + 0.5
        )


def test_most_rated_places(spark, data_dir):
    counts = read_valid_ratings(data_dir).place_id.value_counts()
    actual = dict(audience.approx_most_rated_places(spark, data_dir).collect())
    error_bound = counts.sum() / 4000
    assert (
        set(counts.index[counts >= 2 * error_bound])
        <= set(actual)
        <= set(counts.index[counts >= error_bound])
    )
    assert all(
        abs(estimate - counts[place_id]) <= error_bound
        for place_id, estimate in actual.items()
    )
