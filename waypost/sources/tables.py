"""Readers for input tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waypost.schemas import INPUT_TABLES, TEXT, struct_of
from waypost.sources.daily import DailyTable
from waypost.sources.files import Folder
from waypost.sources.screened import OUTCOME_COLUMN, ValidatedTable
from waypost.sources.store import CSV, KeyedTable, VersionedTable

CSV_GLOB = "*.csv"
EXTERNAL_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "FAILFAST",
}

# Input types accepted in place of each expected type, because they can be widened losslessly.
NARROWER_TYPES = {"bigint": ("int",), "double": ("float", "int")}

# Maps the headers in registry CSV files, and catalogues derived from them, to internal column names.
REGISTRY_COLUMN_MAPPING = {
    "Type": "place_type",
    "Name": "place_name",
    "Address": "address",
    "Grade": "grade",
    "District": "district",
    "AGA Division": "division",
    "PS/MC/UC": "local_authority",
    "City": "city",
    "Tags": "tags",
}


class InputError(ValueError):
    """Raised when an input is missing or does not match the required schema."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a named input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Conform ``df`` to ``schema``, or raise an ``InputError`` listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name)
        not in (expected_type, *NARROWER_TYPES.get(expected_type, ()))
    ]
    if errors:
        raise InputError(f"{source_name}: {'; '.join(errors)}")
    return df.to(schema)


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory of CSV files. Raises ``InputError`` if it is missing."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise InputError(f"{path} does not exist")
    return folder.path.endswith(".csv") or folder.has_match(CSV_GLOB)


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, CSV with a header, or another job's output table, and validate its schema.

    An explicit schema alone would silently fill a missing column with nulls. When reading another
    job's table, uncommitted, superseded and quarantined rows are excluded.
    """
    if is_csv_path(spark, path):
        return _read_csv(spark, path, schema, EXTERNAL_CSV_OPTIONS)
    table = KeyedTable.found_in(spark, path, schema) or VersionedTable(
        spark, path, schema
    )
    if table.is_started():
        return _read_versioned(table)
    df = require_columns(spark.read.parquet(str(path)), schema, path)
    daily_table = DailyTable.found_in(spark, path, schema)
    return daily_table.read().select(*schema.names) if daily_table else df


def _read_versioned(table: VersionedTable) -> DataFrame:
    spark, latest_path = table.spark, table.location()
    if is_csv_path(spark, latest_path):
        return _read_csv(
            spark, latest_path, table.schema, {**CSV.options, "enforceSchema": "true"}
        )
    latest_df = spark.read.parquet(latest_path)
    require_columns(latest_df, table.schema, table.path)
    return (
        ValidatedTable(spark, table.path, table.schema).accepted()
        if OUTCOME_COLUMN in latest_df.columns
        else table.read()
    )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    header = spark.read.options(**options).csv(str(path)).columns
    column_names = [REGISTRY_COLUMN_MAPPING.get(name, name) for name in header]
    read_schema = struct_of(
        **{
            name: schema[name].dataType if name in schema.names else TEXT
            for name in column_names
        }
    )
    return require_columns(
        spark.read.options(**options).schema(read_schema).csv(str(path)), schema, path
    )
