"""Remove boilerplate lines shared by many sites, using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import row_key, unique_column_name
from waypost.operators.joins import broadcast_if_small, join_skew_aware
from waypost.scratch import Scratch
from waypost.workspace import checkpoint_with_count

WHITESPACE_CHARACTERS = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 10, sketch_bits: int = 12
) -> DataFrame:
    """Remove from ``text`` every line that occurs in at least ``min_sites`` distinct ``source`` values.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are kept, as are
    lines found on fewer sites, however often they repeat. Adds ``n_lines`` and ``n_removed``,
    overwriting existing columns with those names; other columns pass through.

    All null sources count as one site. Null text stays null and has zero lines; text with every line
    removed becomes empty. Each input row produces one output row. Duplicate rows do not increase
    site counts and are cleaned identically. Runtime is linear in the text length.
    """
    return _remove_lines(
        docs,
        _find_boilerplate_positions(docs, min_sites, sketch_bits),
        "n_lines",
        "n_removed",
    )


def clean_documents(
    docs: DataFrame, min_sites: int = 10, sketch_bits: int = 12
) -> DataFrame:
    """Like ``remove_boilerplate``, but add no columns, update ``n_chars`` and drop documents that become blank."""
    n_lines_col = unique_column_name(docs, "n_lines")
    n_removed_col = unique_column_name(docs, "n_removed")
    cleaned = _remove_lines(
        docs,
        _find_boilerplate_positions(docs, min_sites, sketch_bits),
        n_lines_col,
        n_removed_col,
    )
    is_changed = F.col(n_removed_col) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~is_changed | F.col("text").rlike(r"\S")).drop(
        n_lines_col, n_removed_col
    )


def _find_boilerplate_positions(
    docs: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the row key and boilerplate line positions for each affected row, without shuffling any text."""
    lines = (
        docs.select(row_key().alias("row"), F.xxhash64("source").alias("site"), "text")
        .select(
            "row",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "content"),
        )
        .withColumn("content", F.btrim("content", F.lit(WHITESPACE_CHARACTERS)))
        .filter("content != ''")
        .select("row", "site", "position", F.xxhash64("content").alias("line"))
    )
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(lines)
        boilerplate, n_boilerplate = scratch.keep_counted(
            _find_frequent_lines(lines, min_sites, sketch_bits, scratch)
        )
        matched_lines = join_skew_aware(
            lines, boilerplate, "line", "left_semi", source=lines, n_table=n_boilerplate
        )
        removals = checkpoint_with_count(
            matched_lines.groupBy("row").agg(F.collect_set("position"))
        )
    return broadcast_if_small(*removals)


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Find lines on at least ``min_sites`` sites, using HyperLogLog estimates and exact counts near the threshold.

    Sketches have a bounded size and merge during aggregation, so a line on every site costs one
    sketch per task. Only borderline lines, with roughly ``min_sites`` sites, are counted exactly.
    """
    margin = max(1, MARGIN_STD_ERRORS * min_sites * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "n_sites"
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    candidates, metrics = scratch.keep_measured(
        lines.groupBy("line")
        .agg(estimate)
        .filter(F.col("n_sites") >= min_sites - margin),
        n_close=F.count_if(~is_above_margin),
    )
    borderline = candidates.filter(~is_above_margin).select("line")
    exact_counts = (
        join_skew_aware(
            lines.select("line", "site"),
            borderline,
            "line",
            "left_semi",
            source=lines,
            n_table=metrics["n_close"],
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    return (
        candidates.filter(is_above_margin)
        .union(exact_counts.filter(F.col("n_sites") >= min_sites))
        .select("line")
    )


def _remove_lines(
    docs: DataFrame, removals: DataFrame, n_lines_col: str, n_removed_col: str
) -> DataFrame:
    """Remove the listed lines from ``text`` and add total and removed line counts under the given column names."""
    row_key_col = unique_column_name(docs, "row")
    positions_col = unique_column_name(docs, "lost")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), positions_col
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Transform a single-element array so the text is split once rather than once per line lookup.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    output_columns = {
        "text": F.when(F.col(positions_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        n_lines_col: F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast(
            "bigint"
        ),
        n_removed_col: F.coalesce(F.array_size(positions_col), F.lit(0)).cast("bigint"),
    }
    return (
        docs.join(
            removals.toDF(row_key_col, positions_col),
            row_key() == F.col(row_key_col),
            "left",
        )
        .withColumns(output_columns)
        .drop(row_key_col, positions_col)
    )
