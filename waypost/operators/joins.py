"""Null-safe joins, size-checked broadcasts and salting of hot keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from waypost.operators.frequent import find_frequent_values
from waypost.workspace import pin, get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_500_000
MAX_BROADCAST_BYTES = 64 * 2**20
VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

ROWS_PER_SHARD = 2_000_000
MAX_SALTED_KEYS = 10_000
# Salted keys are hash-partitioned, so using several salts per task evens out collisions.
SALTS_PER_TASK = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"other_side_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast_row_limit(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_few_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is within the limit."""
    return F.broadcast(rows) if fits_broadcast_row_limit(n_rows) else rows


def fits_broadcast(table: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a table's row count and variable-width column bytes are within the broadcast limits.

    The byte size is only computed if the row check passes. Pass ``n_rows``, if known, to skip the count.
    """
    if not fits_broadcast_row_limit(table.count() if n_rows is None else n_rows):
        return False
    sizes = [
        _estimate_bytes(table[f.name], f.dataType)
        for f in table.schema
        if isinstance(f.dataType, VARIABLE_WIDTH)
    ]
    return (
        not sizes
        or (table.agg(F.sum(reduce(operator.add, sizes))).first()[0] or 0)
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a table with variable-width columns if it is within the row and byte limits."""
    return F.broadcast(table) if fits_broadcast(table, n_rows) else table


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed-width slot in the row."""
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size = F.array_size(value).cast("bigint") * 8
    else:
        size = F.octet_length(value.cast("string")).cast("bigint")
    return F.coalesce(size, F.lit(0))


def join_skew_aware(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
    null_safe: bool = False,
    n_table: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table``. Right and full joins are not supported.

    Broadcasts the table if it is small enough, and otherwise falls back to ``salted_shuffle_join``. The size check
    scans the table, so materialise an expensive one with ``pin`` first and pass its row count as ``n_table``.
    """
    if fits_broadcast(table, n_table):
        return _join(rows, F.broadcast(table), _normalise_join_keys(on), how, null_safe)
    return salted_shuffle_join(rows, table, on, how, source, null_safe)


def salted_shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key across tasks in proportion to its share of the rows.

    The matching ``table`` rows are replicated for each salt. Hot keys are estimated from ``source``, the stored
    table that ``rows`` derives from. If it is omitted, ``rows`` is materialised and used instead.
    """
    keys = _normalise_join_keys(on)
    if source is None:
        rows = source = pin(rows)
    with_salt = partial(_with_salt, _find_hot_keys(source, keys), keys)
    # Hashing the partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salted = with_salt(
        rows,
        F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), F.col("n_salts")),
    )
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
    return _join(salted, replicated, [*keys, "salt"], how, null_safe).drop("salt")


def salt_by_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``salt``: hashed from ``value`` for hot keys, so that equal values share a salt, and 0 otherwise."""
    return _with_salt(
        _find_hot_keys(rows, [key]),
        [key],
        rows,
        F.pmod(F.xxhash64(value), F.col("n_salts")),
    )


def _with_salt(
    hot: DataFrame, keys: Sequence[str], rows: DataFrame, salt: Column
) -> DataFrame:
    with_salt_counts = rows.join(
        hot, F.xxhash64(*keys) == F.col("key_hash"), "left"
    ).fillna({"n_salts": 1})
    return with_salt_counts.select(*rows.columns, salt.alias("salt"))


def _normalise_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, keys, how)
        if null_safe
        else left.join(right, keys, how)
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_hash`` and ``n_salts`` for keys large enough to fill a task. There are fewer than two per task."""
    n_tasks = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTED_KEYS)
    hashes = rows.select(F.xxhash64(*keys).alias("key_hash"))
    n_salts = F.ceil(
        F.col("estimate") / F.col("total") * n_tasks * SALTS_PER_TASK
    ).alias("n_salts")
    # Materialise so that both sides of a join see the same estimates.
    return F.broadcast(
        pin(
            find_frequent_values(hashes, "key_hash", 1 / n_tasks).select(
                "key_hash", n_salts
            )
        )
    )


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, n_incoming: int, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that share a key with the incoming batch.

    The key hashes of a small batch are broadcast, so a large table is filtered map-side
    instead of being shuffled in full for the subsequent join.
    """
    if not fits_broadcast_row_limit(n_incoming):
        return existing
    incoming_hashes = F.broadcast(
        incoming.select(F.xxhash64(*keys).alias("wanted_hash"))
    )
    return existing.join(
        incoming_hashes, F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi"
    )


def is_hot(n_rows: int) -> bool:
    """Return whether a key with ``n_rows`` rows is too large for a single task."""
    return n_rows > ROWS_PER_SHARD


def with_default_shards(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the same columns as ``shard_hot_keys``, set to 0, for data with no hot keys."""
    return rows.withColumns({f"{key}_shard": F.lit(0) for key in keys})


def shard_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, bool]:
    """Add ``<key>_shard`` for each id column. A hot id's rows are spread across shards; all other rows get 0.

    Also returns whether any id was hot. Only the ``MAX_SALTED_KEYS`` largest groups can be split,
    which bounds the broadcast size. Any other group is then no larger than one shard or
    ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    hot_keys = []
    if is_hot(n_rows):
        key_counts = (
            rows.unpivot([], list(keys), "key", "id").groupBy("key", "id").count()
        )
        hot_keys = (
            key_counts.filter(F.col("count") > ROWS_PER_SHARD)
            .orderBy(F.desc("count"))
            .take(MAX_SALTED_KEYS)
        )
    if not hot_keys:
        return with_default_shards(rows, keys), False
    sharded = rows.withColumn("turn", F.monotonically_increasing_id())
    for key in keys:
        shard_counts = [
            (hot_id, math.ceil(size / ROWS_PER_SHARD))
            for column, hot_id, size in hot_keys
            if column == key
        ]
        shard_counts_df = rows.sparkSession.createDataFrame(
            shard_counts, f"{key} bigint, shards int"
        )
        shard = F.expr(f"coalesce(pmod(hash(turn, '{key}'), shards), 0)")
        sharded = (
            sharded.join(F.broadcast(shard_counts_df), key, "left")
            .withColumn(f"{key}_shard", shard)
            .drop("shards")
        )
    # Shard assignment depends on row order, so materialise it to keep it stable across task retries.
    return pin(sharded.drop("turn")), True
