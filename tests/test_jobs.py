"""Tests for batch job idempotency, failure recovery and invalid input handling."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    stop_before_commit,
    write_tables,
)
from waypost.cli import main
from waypost.operators.rating_stats import count_daily_arrivals
from waypost.plans import merge, quality
from waypost.plans.outputs import Outputs
from waypost.plans.recommend import publish_candidates
from waypost.plans.refresh import full_refresh, reconcile
from waypost.plans.report import write_analytics_report
from waypost.queries import loading, stages
from waypost.schemas import (
    CANDIDATE_SCORES_SCHEMA,
    LISTING_COLUMNS,
    PLACE_UPDATES_SCHEMA,
    PLACES_SCHEMA,
)
from waypost.sources.exports import PLACE_HEADER
from waypost.sources.feeds import iter_monthly_batches
from waypost.sources.lists import UnknownUser
from waypost.sources.store import MissingTable
from waypost.sources.tables import (
    InputError,
    read_validated,
    read_table,
    read_tables,
    get_table_path,
)


def test_interrupted_refresh_resumes_from_incomplete_stage(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    source = get_table_path(odd_dir, "place_files")
    with stop_before_commit("users"):
        full_refresh(source, outputs, "nightly")
    with stop_before_commit("analytics"):
        full_refresh(source, outputs, "nightly")
    with pytest.raises(MissingTable):
        outputs.analytics.read()
    assert full_refresh(source, outputs) == ["analytics", "recommendation"]
    assert full_refresh(source, outputs, "nightly") == []
    assert_same_rows(reconcile(outputs), run_sql(stages.FULL_REFRESH_SQL, odd_dir)[1])
    assert (
        outputs.recommendations.entries()
        .join(outputs.places.read(), "place_id", "left_anti")
        .isEmpty()
    )


def test_interrupted_refresh_does_not_resume_with_different_source(
    spark, odd_dir, empty_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    for data_dir in (empty_dir, odd_dir):
        with stop_before_commit("analytics"):
            full_refresh(get_table_path(data_dir, "place_files"), outputs)
    assert_same_rows(
        outputs.places.read(), run_sql(stages.PREPARE_DATA_SQL, odd_dir)[1]
    )


def test_refresh_reports_missing_input_or_column(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        full_refresh(tmp_path / "nothing", Outputs(spark, tmp_path / "out"))
    with pytest.raises(InputError, match="csv_text should be string but is missing"):
        full_refresh(
            get_table_path(odd_dir, "places"), Outputs(spark, tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_refresh_without_valid_records_preserves_existing_catalogue(
    spark, odd_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path / "out")
    places = read_table(spark, odd_dir, "places")
    outputs.places.replace(places)
    csv_missing_column = (
        f"{PLACE_HEADER.removesuffix(',PS/MC/UC')}\nInns,Mill,Quay,A,Kel,East\n"
    )
    source = get_table_path(
        write_tables(tmp_path / "in", place_files=[(1, csv_missing_column)]),
        "place_files",
    )
    with pytest.raises(InputError, match="none of the 1 records"):
        full_refresh(source, outputs)
    assert_same_rows(outputs.places.read(), places)


def test_current_report_is_readable_externally_after_rerun_and_interruption(
    spark, odd_dir, empty_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    write_analytics_report(get_table_path(empty_dir, "places"), outputs)
    summary = write_analytics_report(get_table_path(odd_dir, "places"), outputs)
    with stop_before_commit("analytics"):
        write_analytics_report(get_table_path(empty_dir, "places"), outputs)
    (report_file,) = (
        tmp_path / "analytics" / (tmp_path / "analytics" / "_current").read_text()
    ).glob("*.json")
    report = json.loads(report_file.read_text())
    assert report["n_places"] == summary.places > 0
    assert len(report["clusters"]["districts"]) == len(report["district_summary"])
    for district in report["clusters"]["districts"]:
        assert list(district.values())[4:] == [
            entry["count"] for entry in district["profile"]
        ]
    counts = [entry["count"] for entry in report["type_distribution"]]
    assert counts == sorted(counts, reverse=True)
    sort_keys = [
        (entry["Type"] is not None, entry["Type"], -entry["count"])
        for entry in report["grade_by_type"]
    ]
    assert sort_keys == sorted(sort_keys)


def test_validation_checks_schema_first(spark, odd_dir, tmp_path):
    places, districts = read_tables(spark, odd_dir, "places", "districts")
    with pytest.raises(InputError, match="grade should be string but is missing"):
        quality.validate_places(
            places.drop("grade"), districts, Outputs(spark, tmp_path)
        )


def test_validation_accepts_or_quarantines_every_rating(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    ratings, travellers, places = read_tables(
        spark, odd_dir, "ratings", "travellers", "places"
    )
    counts = quality.validate_ratings(ratings, travellers, places, outputs)
    accepted = outputs.screened_ratings.accepted()
    quarantined = outputs.screened_ratings.quarantined()
    assert (counts.accepted, counts.quarantined) == (
        accepted.filter("status = 'ok'").count(),
        quarantined.filter("status != 'ok'").count(),
    )
    assert_same_rows(accepted.union(quarantined).drop("status"), ratings)


def test_place_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    places, updates = read_tables(spark, odd_dir, "places", "place_updates")
    outputs.places.replace(places)
    merge.refresh_district_summary(outputs)
    with stop_before_commit("places"):
        merge.merge_place_updates(updates, outputs)
    assert_same_rows(outputs.places.read(), places)

    _, expected = run_sql(loading.REFRESH_DISTRICT_SUMMARY_SQL, odd_dir)
    merge.merge_place_updates(updates, outputs)
    assert_same_rows(merge.refresh_district_summary(outputs), expected)
    merge.merge_place_updates(updates, outputs)
    for _ in range(2):
        assert_same_rows(
            merge.refresh_district_summary(outputs),
            [(*row[:-1], 0) for row in expected if row[1]],
        )
    merged = read_validated(spark, outputs.places.path, PLACES_SCHEMA)
    assert_same_rows(
        merged.select("place_id", *LISTING_COLUMNS),
        run_sql(loading.UPSERT_PLACES_SQL, odd_dir)[1],
    )


def test_out_of_order_place_batches_match_single_merge(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    places, updates = read_tables(spark, odd_dir, "places", "place_updates")
    outputs.places.replace(places)
    for batch_index in (2, 0, 1):
        merge.merge_place_updates(
            updates.filter(f"pmod(update_id, 3) = {batch_index}"), outputs
        )
    _, expected = run_sql(
        f"SELECT DISTINCT * EXCLUDE (place_id) FROM ({loading.UPSERT_PLACES_SQL})",
        odd_dir,
    )
    assert_same_rows(
        outputs.places.read().select(*LISTING_COLUMNS).distinct(), expected
    )


def test_late_update_does_not_overwrite_newer_record_or_reopen_listing(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    for day, grade, is_closed in ((20, "A", True), (10, "B", False)):
        update = {
            "update_id": day,
            "grade": grade,
            "changed_at": datetime(2025, 1, day),
        }
        updates = [
            update | {"place_name": "Mill"},
            update | {"place_name": "Inn", "is_closed": is_closed},
        ]
        merge.merge_place_updates(
            create_df(spark, updates, PLACE_UPDATES_SCHEMA), outputs
        )
    assert_same_rows(
        outputs.places.read().select("place_id", "place_name", "grade"),
        [(1, "Mill", "A")],
    )


def test_rating_loads_handle_out_of_order_duplicate_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    batches = list(iter_monthly_batches(read_table(spark, odd_dir, "ratings")))[::-1]
    for table, load in (
        ("current_ratings", merge.merge_current_ratings),
        ("rating_history", merge.load_rating_history),
    ):
        with stop_before_commit(table, label=batches[1][0]):
            for label, batch in batches:
                load(batch, label, outputs)
        for label, batch in batches * 2:
            load(batch, label, outputs)
    merge.merge_current_ratings(
        batches[-1][1], "sent-again-under-another-name", outputs
    )
    assert_same_rows(
        outputs.current_ratings.read(),
        run_sql(loading.UPSERT_CURRENT_RATINGS_SQL, odd_dir)[1],
    )
    assert_same_rows(
        outputs.rating_history.read().drop("rated_on"),
        read_table(spark, odd_dir, "ratings"),
    )
    assert_same_rows(
        count_daily_arrivals(outputs.rating_history.read()),
        run_sql(loading.LOAD_RATINGS_BY_DAY_SQL, odd_dir)[1],
    )


def test_lookup_distinguishes_missing_table_from_unknown_user(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    places = create_df(
        spark,
        [{"place_id": 2**62 + 1, "place_name": ' "Mill" ', "tags": ""}],
        PLACES_SCHEMA,
    )
    with pytest.raises(MissingTable):
        outputs.recommendations.lookup(1)
    publish_candidates(
        create_df(spark, [(1, 5, 1.0)], CANDIDATE_SCORES_SCHEMA), places, outputs
    )
    scores = [
        (user, place, score)
        for user in (2, 3, 2**40)
        for place, score in ((5, 0.1), (2**62 + 1, 4.7))
    ]
    assert (
        publish_candidates(
            create_df(spark, scores, CANDIDATE_SCORES_SCHEMA), places, outputs
        )
        == 3
    )
    for user in (2, 3, 2**40):
        actual = [
            (entry.place_id, entry.Name, entry.Tags, entry.pred_rating)
            for entry in outputs.recommendations.lookup(user)
        ]
        assert actual == [(2**62 + 1, ' "Mill" ', "", 4.7), (5, None, None, 0.1)]
    with pytest.raises(UnknownUser):
        outputs.recommendations.lookup(1)


def test_cli_publishes_and_looks_up_recommendations(spark, odd_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path)]
    input_args = [
        "--candidates",
        get_table_path(odd_dir, "candidate_scores"),
        "--catalogue",
        get_table_path(odd_dir, "places"),
    ]
    assert main(["lookup", "--user-id", "5", *output_args]) == 3
    assert main(["publish", *input_args, *output_args]) == 0
    assert main(["lookup", "--user-id", "4", *output_args]) == 4
    assert (
        main(["analyse", "--catalogue", str(tmp_path / "nothing"), *output_args]) == 2
    )
    capsys.readouterr()
    assert main(["lookup", "--user-id", "5", *output_args]) == 0
    assert len(json.loads(capsys.readouterr().out)) == 10
    assert main(["show-users", *output_args]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[0]) == {
        "user_id": 5,
        "position": 1,
    }
