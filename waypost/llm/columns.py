"""Helpers for reading and passing through input columns, regardless of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def row_key() -> Column:
    """Return a non-null 64-bit hash of id and text, which distinguishes documents that share the same text."""
    return F.xxhash64("doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
