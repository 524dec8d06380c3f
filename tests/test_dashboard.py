"""Tests for dashboard releases as read by a non-Spark consumer. The listings are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import SimulatedCrash, assert_same_rows, create_df, write_tables
from waypost.cli import main
from waypost.plans.outputs import Outputs
from waypost.plans.release import count_released_records
from waypost.sources.dashboard import Dashboard
from waypost.sources.files import Folder
from waypost.sources.store import MissingTable


def read_published_files(dashboard_dir: Path) -> tuple[dict, list[dict]]:
    part_files = (dashboard_dir / "current/recommendations").glob("*.json")
    recommendations = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    return json.loads((dashboard_dir / "current/analytics.json").read_text()), sorted(
        recommendations, key=lambda row: row["user_id"]
    )


def publish_test_snapshot(
    spark, dashboard_dir: Path, size: int, user_id: str = "id"
) -> None:
    recommendations = spark.range(size).selectExpr(f"{user_id} AS user_id")
    Dashboard(spark, dashboard_dir).publish(
        create_df(spark, [(size,)], "n_places bigint"), recommendations
    )


def expected_snapshot(size: int) -> tuple[dict, list[dict]]:
    return {"n_places": size}, [{"user_id": user_id} for user_id in range(size)]


def test_release_has_count_field_per_type_and_ranked_recommendations_per_user(
    spark, tmp_path
):
    types = ["Inns", "B & B. (small)", "", None, "District"]
    places = [
        {"place_id": n, "place_type": name, "district": "North", "grade": "A"}
        for n, name in enumerate(types)
    ]
    places.append(
        {"place_id": 9, "place_type": "Inns", "district": "South", "grade": "B"}
    )
    data_dir = write_tables(
        tmp_path / "data",
        places=places,
        candidate_scores=[(1, 3, 2.0), (1, 9, 4.0), (2, 77, 1.0)],
    )
    input_args = [
        f"--catalogue={data_dir}/places.parquet",
        f"--candidates={data_dir}/candidate_scores.parquet",
    ]
    assert main(["release", *input_args, f"--output={tmp_path}"]) == 0

    analytics, recommendations = read_published_files(tmp_path / "dashboard")
    field_by_type = {
        row["Type"]: row["field"] for row in analytics["clusters"]["type_fields"]
    }
    assert [field_by_type[name] for name in types] == [*types[:3], "null", "District_"]
    counts = {
        row["District"]: [row[field_by_type[name]] for name in types]
        for row in analytics["clusters"]["districts"]
    }
    assert counts == {"North": [1, 1, 1, 1, 1], "South": [1, 0, 0, 0, 0]}
    assert [
        [entry["place_id"] for entry in row["recommendations"]]
        for row in recommendations
    ] == [[9, 3], [77]]

    outputs = Outputs(spark, tmp_path)
    assert outputs.dashboard.document().first().n_places == 6
    assert_same_rows(
        count_released_records(outputs).filter("n_entries > 0"),
        [("North", None, 1, 1), ("South", "Inns", 1, 1)],
    )


def test_publish_replaces_current_release_and_archives_previous(spark, tmp_path):
    with pytest.raises(MissingTable):
        Dashboard(spark, tmp_path).lists()
    for size in (5, 2, 2):
        publish_test_snapshot(spark, tmp_path, size)
        assert read_published_files(tmp_path) == expected_snapshot(size)
    archived_paths = sorted(tmp_path.glob("earlier/*/analytics.json"))
    assert [json.loads(path.read_text())["n_places"] for path in archived_paths] == [
        5,
        2,
    ]


def test_failed_write_or_rename_preserves_previous_release(
    spark, tmp_path, monkeypatch
):
    publish_test_snapshot(spark, tmp_path, 3)
    with pytest.raises(Exception, match="broken list"):
        publish_test_snapshot(
            spark, tmp_path, 4, user_id="if(id = 3, raise_error('broken list'), id)"
        )
    assert read_published_files(tmp_path) == expected_snapshot(3)

    original_rename = Folder.rename

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> None:
        if name.startswith("drafts/") and new_name == "current":
            raise SimulatedCrash
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_or_crash)
    with pytest.raises(SimulatedCrash):
        publish_test_snapshot(spark, tmp_path, 4)
    assert read_published_files(tmp_path) == expected_snapshot(3)
