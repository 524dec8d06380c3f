"""End-to-end CLI tests, from CSV input to recommendation lookup. The listings are synthetic."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.support import assert_same_rows, run_sql
from waypost.cli import main
from waypost.queries import all_queries, catalogue, loading, streams
from waypost.schemas import RATING_VALUES_SCHEMA, TRAVELLERS_SCHEMA
from waypost.sources.exports import PLACE_HEADER
from waypost.sources.tables import read_validated, get_table_path
from waypost.streaming.ratings import PlaceRatingStats


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and returns its stdout lines."""

    def run_command(command: str, **options: object) -> list[str]:
        assert (
            main(
                [
                    command,
                    *(
                        f"--{name.replace('_', '-')}={value}"
                        for name, value in options.items()
                    ),
                ]
            )
            == 0
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_pipeline_stages_share_data_through_output_dir(run, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    landing.mkdir()
    records = [
        f'{["Inns", "Inns", "Spas"][n % 3]},Place {n},"{n}, OSTRA 3",A,District {n % 7},,'
        for n in range(40)
    ]
    (landing / "export.csv").write_text(
        "\n".join([PLACE_HEADER, *records, records[0], "too,short"])
    )

    (prepare_counts,) = map(json.loads, run("prepare", source=landing, output=output))
    assert prepare_counts == {
        "raw_records": 41,
        "malformed_records": 1,
        "places": 40,
        "users": 300,
        "ratings": 5000,
    }

    (summary,) = map(
        json.loads,
        run("analyse", catalogue=output / "places", output=output, clusters=2),
    )
    (analytics,) = map(json.loads, run("show-analytics", output=output))
    assert (summary["places"], summary["districts"], summary["top_type"]) == (
        40,
        7,
        "Inns",
    )
    assert (
        analytics["clusters"]["labels"]
        == summary["cluster_labels"]
        == {"0": "Inns-heavy", "1": "Inns-heavy"}
    )

    run(
        "recommend",
        ratings=output / "ratings",
        catalogue=output / "places",
        output=output,
        list_length=3,
        factors=2,
    )
    (recommendations,) = map(json.loads, run("lookup", output=output, user_id=1))
    assert [entry["City"] for entry in recommendations] == ["Ostra"] * 3


def test_csv_export_round_trips(spark, run, odd_dir, tmp_path):
    travellers_path = get_table_path(odd_dir, "travellers")
    ratings_path = get_table_path(odd_dir, "ratings")
    users_dir, ratings_dir = run(
        "export-csv", output=tmp_path, travellers=travellers_path, ratings=ratings_path
    )
    _, expected_users = run_sql(loading.EXPORT_USERS_CSV_SQL, odd_dir)
    _, expected_ratings = run_sql(loading.EXPORT_RATINGS_CSV_SQL, odd_dir)
    assert_same_rows(
        read_validated(spark, users_dir, TRAVELLERS_SCHEMA), expected_users
    )
    assert_same_rows(
        read_validated(spark, ratings_dir, RATING_VALUES_SCHEMA), expected_ratings
    )


def test_merge_places_prints_changed_districts_only_on_first_run(
    run, odd_dir, tmp_path
):
    inputs = {
        "updates": get_table_path(odd_dir, "place_updates"),
        "start_from": get_table_path(odd_dir, "places"),
    }
    _, summary = run_sql(loading.REFRESH_DISTRICT_SUMMARY_SQL, odd_dir)
    changed_districts = [
        json.loads(line).values()
        for line in run("merge-places", output=tmp_path, **inputs)
    ]
    assert_same_rows(changed_districts, [row for row in summary if row[-1]])
    assert run("merge-places", output=tmp_path, **inputs) == []


def test_stream_processes_available_files(spark, run, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(get_table_path(odd_dir, "ratings"), landing)
    run("stream", job="place-rating-stats", source=landing, output=tmp_path / "stats")
    _, expected = run_sql(streams.STREAM_PLACE_RATING_STATS_SQL, odd_dir)
    assert_same_rows(PlaceRatingStats(spark, tmp_path / "stats").result(), expected)


def test_named_queries_are_listed_and_saved(spark, run, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("list-queries")] == list(all_queries())
    run("query", name="grade_by_type", data=odd_dir, save_to=tmp_path / "grades")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "grades")),
        run_sql(catalogue.GRADE_BY_TYPE_SQL, odd_dir)[1],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "query --name nothing --data .",
        "stream --job nothing --source . --output .",
        "stream --job daily-district-ratings --source . --output .",
        "export-csv --output .",
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments):
    assert main(arguments.split()) == 2
    assert capsys.readouterr().err.startswith("waypost: ")
