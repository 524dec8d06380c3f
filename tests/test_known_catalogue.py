"""Analytics regression tests against known results for a real catalogue of 1,523 places."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import write_tables
from waypost.operators.clustering import cluster_districts
from waypost.operators.profiles import build_type_profiles
from waypost.plans.outputs import Outputs
from waypost.plans.report import write_analytics_report
from waypost.sources.tables import read_table, get_table_path

TYPES = (
    "Restaurants",
    "Spa & Wellness Centers",
    "Spice Gardens",
    "Tourist Shops",
    "Travel Agents",
    "Water Sports Centers",
)

# Place counts by district and type, largest district first. "stray" keys represent values from misaligned columns.
COUNTS = {
    "Colombo": (255, 21, 0, 22, 634, 0),
    "Gampaha": (61, 4, 0, 6, 99, 1),
    "Kandy": (24, 4, 0, 28, 14, 0),
    "Galle": (37, 9, 1, 3, 13, 0),
    "Matale": (12, 2, 24, 7, 0, 0),
    "Kalutara": (12, 11, 0, 3, 13, 4),
    "Kegalle": (16, 0, 10, 0, 6, 3),
    "Puttalam": (5, 1, 0, 0, 11, 12),
    "Kurunegala": (11, 0, 0, 0, 14, 0),
    "Ampara": (0, 0, 0, 0, 14, 0),
    "Matara": (7, 0, 0, 0, 3, 3),
    "Batticaloa": (1, 1, 0, 0, 8, 1),
    "Jaffna": (9, 0, 0, 0, 2, 0),
    "Ratnapura": (3, 0, 0, 3, 2, 0),
    "Trincomalee": (2, 1, 0, 0, 3, 1),
    "Anuradhapura": (4, 1, 0, 0, 1, 0),
    "Hambantota": (2, 3, 0, 0, 1, 0),
    "Nuwara Eliya": (3, 1, 0, 0, 1, 0),
    "Polonnaruwa": (2, 1, 1, 1, 0, 0),
    "Moneragala": (4, 0, 0, 0, 0, 0),
    "Mullaitivu": (3, 0, 0, 0, 0, 0),
    "stray 1": (0, 0, 0, 0, 3, 0),
    "Badulla": (1, 0, 0, 1, 0, 0),
    "stray 2": (0, 0, 0, 0, 2, 0),
    "Kilinochchi": (1, 0, 0, 0, 0, 0),
    "N/A": (0, 0, 0, 0, 1, 0),
    "stray 3": (1, 0, 0, 0, 0, 0),
    **{f"stray {number}": (0, 0, 0, 0, 1, 0) for number in range(4, 11)},
}
EXPECTED_COST = 48.579562


@pytest.fixture(scope="module")
def known_dir(tmp_path_factory) -> str:
    listings = [
        (district, place_type)
        for district, counts in COUNTS.items()
        for place_type, n in zip(TYPES, counts)
        for _ in range(n)
    ]
    places = [
        {"place_id": i, "district": d, "place_type": t, "grade": "Unrated"}
        for i, (d, t) in enumerate(listings)
    ]
    return write_tables(tmp_path_factory.mktemp("known"), places=places)


def test_report_matches_known_results(spark, known_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    summary = write_analytics_report(get_table_path(known_dir, "places"), outputs)
    assert (summary.places, summary.districts, summary.top_type) == (
        1523,
        34,
        "Travel Agents",
    )

    (report_file,) = Path(outputs.analytics.location()).glob("*.json")
    report = json.loads(report_file.read_text())
    assert [entry["count"] for entry in report["type_distribution"]] == [
        852,
        476,
        74,
        60,
        36,
        25,
    ]
    assert report["district_distribution"] == [
        {"District": d, "count": sum(COUNTS[d])} for d in list(COUNTS)[:15]
    ]
    assert [entry["Type"] for entry in report["grade_by_type"]] == list(TYPES)
    assert [entry["dominant_type"] for entry in report["district_summary"][:5]] == [
        "Travel Agents",
        "Travel Agents",
        "Tourist Shops",
        "Restaurants",
        "Spice Gardens",
    ]
    clusters = report["clusters"]
    assert clusters["labels"] == summary.cluster_labels
    assert sorted(clusters["labels"]) == ["0", "1", "2", "3"]
    assert {
        d["District"]: tuple(entry["count"] for entry in d["profile"])
        for d in clusters["districts"]
    } == COUNTS


def test_clustering_with_restarts_does_not_exceed_baseline_cost(spark, known_dir):
    assignments = cluster_districts(
        build_type_profiles(read_table(spark, known_dir, "places"), ["district"]),
        restarts=8,
    ).collect()
    cluster_sizes = Counter(row.cluster_id for row in assignments)
    assert assignments[0].training_cost <= EXPECTED_COST
    assert [
        cluster_sizes[row.cluster_id]
        for row in assignments
        if row.district == "Colombo"
    ] == [1]
