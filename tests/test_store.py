"""Tests for output table overwrites, upserts and recovery from interrupted writes."""

from __future__ import annotations

import re
import shutil
from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, current_plan, create_df, stop_before_commit
from waypost.schemas import LONG, TEXT, struct_of
from waypost.sources import store
from waypost.sources.daily import DailyTable
from waypost.sources.screened import ValidatedTable
from waypost.sources.store import KeyedTable, MissingTable, VersionedTable
from waypost.sources.tables import InputError, read_validated
from waypost.workspace import make_temp_path, pin, get_shared_dir

PAIRS_SCHEMA = struct_of(name=TEXT, value=LONG)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_replace_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "pairs", PAIRS_SCHEMA)
    with pytest.raises(MissingTable):
        table.read()
    table.replace(create_df(spark, [("a", 1)], PAIRS_SCHEMA))
    with stop_before_commit("pairs"):
        table.replace(create_df(spark, [("b", 2)], PAIRS_SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(create_df(spark, [("c", 3)], PAIRS_SCHEMA))
    assert_same_rows(read_validated(spark, table.path, PAIRS_SCHEMA), [("c", 3)])
    assert len(table.superseded()) == 2


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA)
    for label in ("one", "two", "one"):
        table.append(create_df(spark, [(label, 1)], PAIRS_SCHEMA), label)
    assert_same_rows(table.read(), [("one", 1), ("two", 1)])


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, tmp_path, PAIRS_SCHEMA).append(
            create_df(spark, [], PAIRS_SCHEMA), "../elsewhere"
        )


@pytest.mark.parametrize("max_pending", [2, 16])
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, monkeypatch, max_pending):
    monkeypatch.setattr(store, "MAX_PENDING_CHANGES", max_pending)
    table = KeyedTable(spark, tmp_path, PAIRS_SCHEMA, ["name"])
    table.replace(
        create_df(spark, [("a", 1), ("b", 1), ("kept", 1), (None, 1)], PAIRS_SCHEMA)
    )
    change_schema = "name string, value bigint, is_removed boolean"
    table.upsert(
        create_df(
            spark, [("a", 2, True), ("b", 2, True), (None, 2, False)], change_schema
        )
    )
    table.upsert(create_df(spark, [("a", 3), ("c", 3)], PAIRS_SCHEMA))
    table.upsert(create_df(spark, [("c", 4)], PAIRS_SCHEMA))
    assert_same_rows(table.read(), [("a", 3), ("c", 4), ("kept", 1), (None, 2)])
    assert_same_rows(
        table.changes_after(2, PAIRS_SCHEMA), [("a", 3), ("c", 3), ("c", 4)]
    )
    table.replace(create_df(spark, [], PAIRS_SCHEMA))
    assert table.changes_after(2, PAIRS_SCHEMA) is None


def test_deleting_superseded_dirs_preserves_rows_and_labels(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "pairs", PAIRS_SCHEMA, ["name"])
    for value in (1, 2):
        table.upsert(
            create_df(spark, [("a", value)], PAIRS_SCHEMA), f"delivery-{value}"
        )
    table.compact()
    for directory in table.superseded():
        shutil.rmtree(directory)
    table.upsert(create_df(spark, [("a", 1)], PAIRS_SCHEMA), "delivery-1")
    assert_same_rows(table.read(), [("a", 2)])
    assert table.changes_after(1, PAIRS_SCHEMA) is None
    assert table.changes_after(2, PAIRS_SCHEMA).isEmpty()


def test_small_batch_semi_joins_every_scan_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIRS_SCHEMA, ["name"])
    batch = create_df(
        spark, [("1", 0), ("250", 0), ("900", 0), ("new", 0)], PAIRS_SCHEMA
    )
    assert table.read_near(batch, 4).isEmpty()
    table.replace(spark.range(1000).selectExpr("string(id) AS name", "0L AS value"))
    for size in (500, 100):
        table.upsert(
            spark.range(size).selectExpr("string(id) AS name", f"{size}L AS value")
        )

    matched_df = table.read_near(batch, 4)
    assert_same_rows(matched_df, [("1", 100), ("250", 500), ("900", 0)])
    plan_nodes = re.findall(
        r"FileScan|Exchange hashpartitioning|LeftSemi", current_plan(matched_df)
    )
    assert {parent for parent, node in pairwise(plan_nodes) if node == "FileScan"} == {
        "LeftSemi"
    }


def test_daily_table_ignores_uncommitted_batch(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "history", PAIRS_SCHEMA, "day")
    first_batch = [("a", 1, MONDAY), ("b", 1, None)]
    second_batch = [("late", 2, MONDAY), ("c", 2, TUESDAY)]
    schema = "name string, value bigint, day date"
    table.append(create_df(spark, first_batch, schema), "first")
    with stop_before_commit("history"):
        table.append(create_df(spark, second_batch, schema), "second")
    assert_same_rows(table.read(), first_batch)
    for _ in range(2):
        table.append(create_df(spark, second_batch, schema), "second")
    assert_same_rows(table.read(), first_batch + second_batch)
    assert_same_rows(table.read([TUESDAY, date(2030, 1, 1)]), second_batch[1:])
    assert (tmp_path / "history" / "day=2025-03-03").is_dir()


def test_read_validated_excludes_superseded_quarantined_and_uncommitted_rows(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, tmp_path / "merged", PAIRS_SCHEMA, ["name"])
    for value in (0, 1):
        keyed_table.upsert(create_df(spark, [("a", value)], PAIRS_SCHEMA))

    validated_table = ValidatedTable(spark, tmp_path / "screened", PAIRS_SCHEMA)
    validated_table.screen(
        create_df(spark, [("a", 0), ("a", 1)], PAIRS_SCHEMA), F.col("value") > 0
    )

    daily_table = DailyTable(spark, tmp_path / "daily", PAIRS_SCHEMA, "day")
    batch = create_df(spark, [("a", 1)], PAIRS_SCHEMA).withColumn("day", F.lit(MONDAY))
    with stop_before_commit("daily"):
        daily_table.append(batch, "first")
    daily_table.append(batch, "first")

    for name in ("merged", "screened", "daily"):
        assert_same_rows(
            read_validated(spark, tmp_path / name, PAIRS_SCHEMA), [("a", 1)]
        )


def test_read_validated_widens_numeric_types_and_drops_extra_columns(spark, tmp_path):
    create_df(
        spark, [(1, "x", "a")], "value int, extra string, name string"
    ).write.parquet(str(tmp_path / "narrow"))
    df = read_validated(spark, tmp_path / "narrow", PAIRS_SCHEMA)
    assert df.schema == PAIRS_SCHEMA
    assert_same_rows(df, [("a", 1)])


def test_read_validated_reports_missing_input_and_schema_mismatches(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_validated(spark, tmp_path / "nothing", PAIRS_SCHEMA)
    create_df(spark, [("1",)], "value string").write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(
        InputError,
        match="name should be string but is missing; value should be bigint but is string",
    ):
        read_validated(spark, tmp_path / "wrong", PAIRS_SCHEMA)


def test_temp_paths_are_unique_and_under_shared_dir(spark):
    assert make_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_temp_path(spark, "job") != make_temp_path(spark, "job")


def test_shared_dir_overrides_existing_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    pin(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
