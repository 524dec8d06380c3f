"""Tests for clustering, checked against NumPy reference calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, settings, read_valid_ratings
from waypost.operators import clustering
from waypost.operators.profiles import build_type_profiles
from waypost.plans.outputs import Outputs
from waypost.plans.report import write_district_profile
from waypost.queries import clusters
from waypost.schemas import PLACES_SCHEMA
from waypost.sources.tables import read_table

# Placeholder for a null place type, because pd.crosstab drops nulls.
NULL_TYPE_SENTINEL = "\x01"


def read_places(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/places.parquet").fillna(
        {"place_type": NULL_TYPE_SENTINEL}
    )


def z_scores(counts: pd.DataFrame) -> pd.DataFrame:
    return ((counts - counts.mean()) / counts.std()).fillna(0)


def compute_cluster_metrics(
    vectors: pd.DataFrame, cluster_ids: pd.Series
) -> tuple[float, float]:
    """Return the within-cluster sum of squares and the fraction of rows assigned to their nearest centroid."""
    centroids = vectors.groupby(cluster_ids).mean()
    assigned_sq_dist = (
        (vectors - vectors.groupby(cluster_ids).transform("mean")) ** 2
    ).sum(axis=1)
    min_sq_dist = (
        ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    return assigned_sq_dist.sum(), (assigned_sq_dist <= min_sq_dist + 1e-9).mean()


def create_district_places(spark, counts: dict[str, dict[str | None, int]]):
    rows = [
        {"district": d, "place_type": t}
        for d, types in counts.items()
        for t, n in types.items()
        for _ in range(n)
    ]
    return create_df(spark, rows, PLACES_SCHEMA)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_district_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    places = read_places(data_dir)
    counts = pd.crosstab(places.district, places.place_type)
    actual = (
        clusters.cluster_districts(spark, data_dir)
        .toPandas()
        .set_index("district")
        .loc[counts.index]
    )
    cost, nearest_fraction = compute_cluster_metrics(
        z_scores(counts), actual.cluster_id
    )
    labels = (
        counts.groupby(actual.cluster_id)
        .sum()
        .idxmax(axis=1)
        .replace(NULL_TYPE_SENTINEL, "null")
        + "-heavy"
    )
    assert set(actual.cluster_id) == {0, 1, 2, 3}
    assert list(actual.total) == list(counts.sum(axis=1))
    assert list(actual.cluster_label) == list(labels[actual.cluster_id])
    assert list(actual.training_cost) == pytest.approx([cost] * len(counts), rel=0.01)
    assert nearest_fraction >= 0.95


def test_clusters_are_independent_of_input_order(spark, small_dir):
    shuffled = read_table(spark, small_dir, "places").orderBy(F.rand(3)).repartition(5)
    actual = clustering.cluster_districts(build_type_profiles(shuffled, ["district"]))
    assert_same_rows(
        actual.select("district", "cluster_id"),
        clusters.cluster_districts(spark, small_dir).select("district", "cluster_id"),
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    places = create_district_places(
        spark, {"a": {None: 2, "Inns": 2}, "b": {None: 2, "Inns": 2}, "c": {"Inns": 1}}
    )
    actual = clustering.cluster_districts(build_type_profiles(places, ["district"]))
    assert actual.select("cluster_id").distinct().count() == 2
    assert_same_rows(
        actual.select("district", "cluster_label", "training_cost"),
        [("a", "null-heavy", 0.0), ("b", "null-heavy", 0.0), ("c", "Inns-heavy", 0.0)],
    )


def test_handles_many_types_with_fewer_districts_than_clusters(spark):
    rows = [{"district": "North", "place_type": f"Type {n}"} for n in range(6)] + [
        {"district": "South"}
    ]
    actual = clustering.cluster_districts(
        build_type_profiles(create_df(spark, rows, PLACES_SCHEMA), ["district"])
    )
    assert_same_rows(actual.select("cluster_id", "training_cost"), [(0, 0.0), (1, 0.0)])


def test_single_district_has_zero_z_scores(spark):
    profiles = build_type_profiles(
        create_district_places(spark, {"a": {"Inns": 3, "Tea": 1}}), ["district"]
    )
    assert_same_rows(
        profiles.long(with_z_scores=True), [("a", "Inns", 3, 0.0), ("a", "Tea", 1, 0.0)]
    )


def test_sweep_returns_k_non_empty_clusters_for_each_k(spark, small_dir):
    places = read_places(small_dir)
    vectors = z_scores(pd.crosstab(places.district, places.place_type))
    costs = {}
    for k, actual in (
        clusters.cluster_count_sweep(spark, small_dir)
        .toPandas()
        .set_index("district")
        .groupby("k")
    ):
        costs[k], nearest_fraction = compute_cluster_metrics(vectors, actual.cluster_id)
        assert sorted(actual.index) == list(vectors.index)
        assert set(actual.cluster_id) == set(range(k))
        assert actual.training_cost.unique() == pytest.approx([costs[k]], rel=0.01)
        assert nearest_fraction >= 0.95
    assert list(costs) == [2, 3, 4, 5, 6, 7, 8]
    assert costs[8] < costs[2]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_city_clusters_match_twenty_lloyd_iterations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    places = (
        read_places(data_dir).dropna(subset="city").query("city not in ('', 'Unknown')")
    )
    counts = pd.crosstab([places.district, places.city], places.place_type)
    totals = counts.sum(axis=1).sort_values(ascending=False, kind="stable")
    vectors = counts.div(totals, axis=0).loc[totals.index].to_numpy()
    centroids = vectors[:4].copy()
    for _ in range(20):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assignments = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(
            axis=1
        )
        for cluster in set(assignments):
            centroids[cluster] = vectors[assignments == cluster].mean(axis=0)
    expected = [
        (*city, total, cluster)
        for (city, total), cluster in zip(totals.items(), assignments.tolist())
    ]
    assert_same_rows(clusters.cluster_cities(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_traveller_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = read_valid_ratings(data_dir).merge(read_places(data_dir))
    ratings = ratings[ratings.place_type.map(lambda name: name != NULL_TYPE_SENTINEL)]
    counts = pd.crosstab(ratings.user_id, ratings.place_type)
    vectors = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        clusters.cluster_travellers(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    cost, nearest_fraction = compute_cluster_metrics(vectors, actual.cluster_id)
    assert actual.n_ratings.to_dict() == counts.sum(axis=1).to_dict()
    assert set(actual.cluster_id) == {0, 1, 2, 3}
    assert list(actual.cluster_label) == list(
        (counts.groupby(actual.cluster_id).sum().idxmax(axis=1) + "-heavy")[
            actual.cluster_id
        ]
    )
    assert nearest_fraction >= 0.9
    assert cost <= 0.85 * np.square(vectors - vectors.mean()).to_numpy().sum()


def test_wide_profile_has_unique_column_for_each_edge_case_type(spark, tmp_path):
    places = create_district_places(
        spark,
        {
            "a": {None: 1, "": 2, "null": 3, "Inns": 4},
            "b": {"inns": 5, "District": 6, "x.`y`": 7},
        },
    )
    write_district_profile(places, Outputs(spark, tmp_path))
    table_dir = tmp_path / "district_profile"
    wide_profile = spark.read.parquet(
        str(table_dir / (table_dir / "_current").read_text())
    )
    assert wide_profile.columns == [
        "district",
        "null",
        "_",
        "District_",
        "Inns",
        "inns_",
        "null_",
        "x.`y`",
    ]
    assert_same_rows(
        wide_profile, [("a", 1, 2, 0, 4, 0, 3, 0), ("b", 0, 0, 6, 0, 5, 0, 7)]
    )


def test_raises_when_type_count_exceeds_pivot_limit(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError, match="more than 2 place types"
    ):
        build_type_profiles(
            create_district_places(spark, {"a": {"x": 1, "y": 1, "z": 1}}), ["district"]
        )


def test_summary_aggregates_each_cluster(spark, odd_dir):
    members = clusters.cluster_districts(spark, odd_dir).toPandas()
    members = members.sort_values(["total", "district"], ascending=[False, True])
    expected = [
        (
            cluster,
            label,
            len(rows),
            rows.total.sum().item(),
            rows.district.iloc[0],
            rows.training_cost.iloc[0].item(),
        )
        for (cluster, label), rows in members.groupby(["cluster_id", "cluster_label"])
    ]
    assert_same_rows(clusters.cluster_summary(spark, odd_dir), expected)
