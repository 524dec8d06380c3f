"""Tests that results are unaffected by task retries and executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.support import assert_same_rows, simulate_executor_loss, run_sql
from waypost.operators.cleaning import build_catalogue
from waypost.plans.outputs import Outputs
from waypost.plans.quality import validate_ratings
from waypost.queries import all_queries, get_reference_sql
from waypost.sources.tables import read_table, read_tables
from waypost.workspace import checkpoint_with_count


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    return df.repartition(2).mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_inflate_row_count(spark):
    checkpointed_df, row_count = checkpoint_with_count(
        fail_first_attempt(spark.range(100))
    )
    assert row_count == checkpointed_df.count() == 100


def test_place_ids_are_stable_across_task_retries(spark, odd_dir):
    raw_places = read_table(spark, odd_dir, "raw_places")
    assert_same_rows(
        build_catalogue(fail_first_attempt(raw_places)).rows,
        build_catalogue(raw_places).rows,
    )


def test_retried_write_does_not_duplicate_rows(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path)
    ratings, travellers, places = read_tables(
        spark, odd_dir, "ratings", "travellers", "places"
    )
    counts = validate_ratings(fail_first_attempt(ratings), travellers, places, outputs)
    assert counts.accepted + counts.quarantined == ratings.count()
    assert_same_rows(outputs.screened_ratings.read().select(*ratings.columns), ratings)


@pytest.mark.parametrize("name", ["assign_place_ids", "upsert_places"])
def test_query_tolerates_executor_loss_after_each_checkpoint(
    spark, odd_dir, monkeypatch, name
):
    query = all_queries()[name]
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(
        query(spark, odd_dir), run_sql(get_reference_sql(query), odd_dir)[1]
    )
