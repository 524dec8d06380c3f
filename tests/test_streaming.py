"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, stop_before_commit
from waypost.queries import sql_parts as sql
from waypost.queries import streams
from waypost.schemas import INPUT_TABLES
from waypost.sources.exports import PLACE_HEADER
from waypost.sources.feeds import read_csv_stream, read_parquet_stream, replay_table
from waypost.sources.tables import read_table, get_table_path
from waypost.streaming.listings import DistinctListings, OpenListingCounts
from waypost.streaming.ratings import (
    DailyDistrictRatings,
    DistinctRatings,
    PlaceRatingStats,
    TrendingPlaces,
)

RESTART_CASES = [
    (DistinctListings, "place_files", "listings", streams.STREAM_PLACE_FILES_SQL),
    (OpenListingCounts, "place_updates", "counts", streams.STREAM_LISTING_COUNTS_SQL),
    (
        OpenListingCounts,
        "place_updates",
        "listing_states",
        streams.STREAM_LISTING_COUNTS_SQL,
    ),
    (DistinctRatings, "ratings", "ratings", streams.STREAM_RATING_DEDUPE_SQL),
    (
        DailyDistrictRatings,
        "ratings",
        "daily_figures",
        streams.STREAM_DAILY_DISTRICT_RATINGS_SQL,
    ),
    (PlaceRatingStats, "ratings", "place_stats", streams.STREAM_PLACE_RATING_STATS_SQL),
    (TrendingPlaces, "ratings", "leaders", streams.STREAM_TRENDING_PLACES_SQL),
]


def delete_last_commit(output_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a failure after a batch's tables were written."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.glob("[0-9]*")), default=None
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job_type", "source", "stopped_table", "statement"),
    RESTART_CASES,
    ids=[case[2] for case in RESTART_CASES],
)
def test_output_is_exactly_once_across_restarts_before_and_after_write(
    spark, odd_dir, tmp_path, job_type, source, stopped_table, statement
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    source_table = pq.read_table(get_table_path(odd_dir, source))
    static_inputs = (
        [read_table(spark, odd_dir, "places")]
        if job_type is DailyDistrictRatings
        else []
    )

    def run_job():
        return job_type(spark, output_dir, *static_inputs).catch_up(
            read_parquet_stream(spark, landing_dir, INPUT_TABLES[source], 1)
        )

    pq.write_table(
        source_table[len(source_table) // 3 :], landing_dir / "first.parquet"
    )
    run_job()
    pq.write_table(
        source_table[: len(source_table) // 3], landing_dir / "second.parquet"
    )
    with stop_before_commit(stopped_table):
        run_job()
    run_job()
    delete_last_commit(output_dir)
    assert_same_rows(run_job(), run_sql(statement, odd_dir)[1])


def test_replay_runs_multiple_batches_and_quarantines_rejected_rows(
    spark, odd_dir, tmp_path
):
    job = DistinctRatings(spark, tmp_path)
    job.catch_up(replay_table(spark, odd_dir, "ratings"))
    _, rejected = run_sql(
        f"FROM ratings EXCEPT ALL FROM {sql.VALID_RATINGS} WHERE {sql.IS_TIMELY}",
        odd_dir,
    )
    assert len(job.ratings.ledger.committed()) == 3
    assert len(list(tmp_path.glob("_checkpoints/*"))) == 1
    assert_same_rows(job.quarantine.read().drop("reason"), rejected)
    assert_same_rows(
        job.quarantine.read().select("reason").distinct(),
        [("invalid",), ("undated",), ("too_late",)],
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DistinctListings(spark, tmp_path / "output")
    landing_dir.mkdir()
    for file_id in (9, 4):
        # The truncated second record is synthetic.
        (landing_dir / f"{file_id}.csv").write_text(
            f'{PLACE_HEADER}\nInns, Mill ,"1,\nOSTRA 2",,,,\nInns,"cut'
        )
        job.catch_up(read_csv_stream(spark, landing_dir))
    assert len(list(tmp_path.glob("output/_checkpoints/*"))) == 1
    assert_same_rows(job.result(), [("Mill", "1,\nOSTRA 2", "Ostra", 2, 4)])
    assert_same_rows(job.quarantine.read(), [(9, 'Inns,"cut'), (4, 'Inns,"cut')])
