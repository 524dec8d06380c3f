"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.schemas import INPUT_TABLES
from waypost.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, INPUT_TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def read_valid_ratings(data_dir: str) -> pd.DataFrame:
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet").dropna(
        subset=["user_id", "place_id"]
    )
    return ratings[ratings.rating.between(1, 5)].astype(
        {"user_id": "int64", "place_id": "int64"}
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected
    ]


def current_plan(rows: DataFrame) -> str:
    """Return the physical plan, including any changes adaptive query execution has made so far."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return current_plan(rows)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written inside the block."""
    plans = []

    def with_plan_capture(original: Callable) -> Callable:
        def wrapper(rows: DataFrame):
            plans.append(current_plan(rows))
            return original(rows)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            with_plan_capture(ClassicDataFrame.checkpoint),
        )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_capture(ClassicDataFrame.write.fget)),
        )
        yield plans


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stop_before_commit(table: str, label: str = ""):
    """Simulate a crash after a table's files are written but before they are committed."""
    original_make_marker = Folder.make_marker

    def make_marker_or_crash(folder: Folder, name: str) -> None:
        if folder.path.removesuffix("/_loads").endswith(f"/{table}") and label in name:
            raise SimulatedCrash(table)
        original_make_marker(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=table):
        patch.setattr(Folder, "make_marker", make_marker_or_crash)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and unregister all shuffle outputs."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in row
        ],
    )
