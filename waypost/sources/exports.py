"""Read and parse the registry's CSV exports from a directory or a Parquet archive with one file per row.

Spark's multiline CSV reader cannot detect a file truncated inside its last field, and it
rewrites line endings inside quotes. Records are therefore split and validated with regular
expressions first, and only well-formed ones are passed to ``from_csv`` with an explicit schema.

A single file may contain much of a batch, so files in a directory are read line by line. Records
are rebalanced across tasks before parsing, which is far more expensive than the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from waypost.functions.ratings import is_rating_in_range
from waypost.schemas import (
    EXPORT_FILES_SCHEMA,
    LISTING_COLUMNS,
    LISTINGS_SCHEMA,
    RATING_VALUES_SCHEMA,
)
from waypost.sources.tables import CSV_GLOB, InputError, is_csv_path, read_validated
from waypost.workspace import pin

# Expected header lines for the place and rating exports.
PLACE_HEADER = "Type,Name,Address,Grade,District,AGA Division,PS/MC/UC"
RATING_HEADER = "user_id,place_id,rating"

# Possessive quantifiers avoid backtracking and stack growth on long fields.
OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
AT_FIELD_START = r"(?<![^,\n])"
ANY_RECORD = rf'(?:[^"\r\n]++|{AT_FIELD_START}{OPEN_QUOTE}"?+|"|\r(?!\n))*+'
HEADER_OR_RECORD = rf"\A[^\n]*+\n?|({ANY_RECORD})(?:\r?\n|\z)"
ENDS_INSIDE_QUOTE = (
    rf'\A(?:[^"]++|{AT_FIELD_START}{OPEN_QUOTE}"|(?<=[^,])")*+{OPEN_QUOTE}\z'
)
VALID_FIELD_PATTERN = rf'(?:{OPEN_QUOTE}"|(?!")[^,]*+)'
VALID_LISTING_PATTERN = rf"\A{VALID_FIELD_PATTERN}(?:,{VALID_FIELD_PATTERN}){{{len(LISTING_COLUMNS) - 1}}}\z"
VALID_RATING_PATTERN = r"\A[0-9]++,[0-9]++,-?[0-9]++(?:\.[0-9]++)?\z"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` from Spark's text reader with its ``file_id``, ``path`` and ``block`` offset.

    ``file_id`` is the file name's stem if it is numeric, otherwise a hash of the file name.
    """
    file_name = F.col("_metadata.file_name")
    file_id = F.coalesce(
        F.regexp_extract(file_name, r"\A([0-9]+)\.csv\z", 1).try_cast("bigint"),
        F.xxhash64(file_name),
    )
    location_cols = F.col("_metadata.file_path").alias("path"), F.col(
        "_metadata.file_block_start"
    ).alias("block")
    return text_df.select(
        file_id.alias("file_id"), *location_cols, F.col("value").alias("line")
    )


def read_export_files(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read an archive as ``file_id`` and ``csv_text``, or a CSV directory as lines (see ``with_file_metadata``)."""
    if not is_csv_path(spark, path):
        return read_validated(spark, path, EXPORT_FILES_SCHEMA)
    lines = with_file_metadata(
        spark.read.text(str(path), lineSep="\n", pathGlobFilter=CSV_GLOB)
    )
    if lines.filter(F.col("line").contains(header)).isEmpty():
        raise InputError(f"no file in {path} has the columns {header}")
    return lines


def split_records(files: DataFrame) -> DataFrame:
    """Return each raw CSV ``record`` with its ``file_id``, skipping headers. Quoted fields may span lines."""
    if "csv_text" in files.columns:
        record_array = F.regexp_extract_all("csv_text", F.lit(HEADER_OR_RECORD), 1)
        records = files.select("file_id", F.explode(record_array).alias("record"))
    else:
        records = _merge_multiline_records(files)
    return records.filter("record != ''").hint("rebalance")


def split_lines(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and each non-empty line after the header as ``record``, parallelized by file block."""
    if "csv_text" in files.columns:
        lines = files.select(
            "file_id",
            F.posexplode(F.split("csv_text", r"\r?\n")).alias("position", "record"),
        )
        return (
            lines.filter("position > 0 AND record != ''")
            .drop("position")
            .hint("rebalance")
        )
    block_window = Window.partitionBy("path", "block").orderBy("order")
    lines = files.withColumn("order", F.monotonically_increasing_id()).withColumn(
        "n", F.row_number().over(block_window)
    )
    return (
        lines.filter("block > 0 OR n > 1")
        .select("file_id", _as_record(F.col("line")))
        .filter("record != ''")
    )


def _as_record(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "").alias("record")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records using running sums, without loading a whole file into memory.

    A line's final quote state depends on its initial state, so both initial states are evaluated. If the results
    agree, the line resets the state. Otherwise it preserves or toggles the state, and the toggles are counted.
    Each file block is summed independently for both states; ``_compute_block_start_states`` resolves which applies.
    """
    block_window = Window.partitionBy("path", "block").orderBy("order")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    opens_quote, stays_quoted = (
        F.concat(F.lit(prefix), "line").rlike(ENDS_INSIDE_QUOTE).cast("int")
        for prefix in ("", '"')
    )
    lines = (
        lines.withColumns(
            {
                "order": F.monotonically_increasing_id(),
                "opens": opens_quote,
                "stays": stays_quoted,
            }
        )
        .withColumn("n", F.row_number().over(block_window))
        .filter("block > 0 OR n > 1")
    )
    record_counts = {
        f"ended_{state}": F.sum(1 - F.col(f"quoted_{state}")).over(running_window)
        for state in (0, 1)
    }
    # Materialize so that both sides of the join see the same file block boundaries.
    line_states = pin(
        _with_quote_states(lines, running_window)
        .withColumns(record_counts)
        .drop("order", "opens", "stays")
    )
    record_number = F.expr(
        "earlier + if(start = 0, ended_0 + quoted_0, ended_1 + quoted_1)"
    ).alias("number")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "n", "line")))["line"], "\n"
    )
    return (
        line_states.join(_compute_block_start_states(line_states), ["path", "block"])
        .groupBy("path", "file_id", record_number)
        .agg(_as_record(record_text))
        .select("file_id", "record")
    )


def _with_quote_states(transitions: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Add the quote state after each row, assuming an unquoted (``quoted_0``) or quoted (``quoted_1``) start."""
    last_reset = F.last(
        F.expr("if(opens = stays, opens + reversals, NULL)"), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn(
            "reversals",
            F.count_if(F.col("opens") > F.col("stays")).over(running_window),
        )
        .withColumns(
            {
                f"quoted_{state}": (
                    F.coalesce(last_reset, F.lit(state)) + F.col("reversals")
                )
                % 2
                for state in (0, 1)
            }
        )
        .drop("reversals")
    )


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``start``) and count of records completed before it (``earlier``)."""
    blocks = line_states.groupBy("path", "block").agg(
        F.max_by("quoted_0", "n").alias("opens"),
        F.max_by("quoted_1", "n").alias("stays"),
        *(F.max(name).alias(name) for name in ("ended_0", "ended_1")),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    record_count = F.expr("if(start = 0, ended_0, ended_1)")
    return (
        _with_quote_states(blocks, running_window)
        .withColumn("start", F.lag("quoted_0", default=0).over(file_window))
        .select(
            "path",
            "block",
            "start",
            (F.sum(record_count).over(running_window) - record_count).alias("earlier"),
        )
    )


def parse_listings(records: DataFrame) -> DataFrame:
    """Parse valid records into the seven listing columns, keeping invalid ones as text in ``malformed_record``."""
    flagged_df = records.withColumn(
        "is_whole", F.col("record").rlike(VALID_LISTING_PATTERN)
    )
    listing = F.from_csv("record", LISTINGS_SCHEMA.toDDL(), {"escape": '"'})
    return flagged_df.select(
        "file_id",
        F.when(F.col("is_whole"), listing).alias("listing"),
        F.when(~F.col("is_whole"), F.col("record")).alias("malformed_record"),
    ).select("file_id", "listing.*", "malformed_record")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ratings and set ``status`` to ok, off_scale or malformed. Invalid rows keep their raw ``line``."""
    rating_struct = F.when(
        F.col("record").rlike(VALID_RATING_PATTERN),
        F.from_csv("record", RATING_VALUES_SCHEMA.toDDL()),
    )
    # An ID that overflows 64 bits matches the pattern but parses to null.
    validated_struct = F.expr(
        "if(typed.user_id IS NULL OR typed.place_id IS NULL, NULL, typed)"
    )
    parsed_df = (
        lines.withColumn("typed", rating_struct)
        .withColumn("typed", validated_struct)
        .select("file_id", "typed.*", "record")
    )
    status = (
        F.when(F.col("rating").isNull(), "malformed")
        .when(is_rating_in_range(), "ok")
        .otherwise("off_scale")
    )
    return parsed_df.withColumn("status", status).select(
        "file_id",
        "status",
        *RATING_VALUES_SCHEMA.names,
        F.expr("if(status = 'ok', NULL, record)").alias("line"),
    )
