"""Tests for reading registry exports and writing the catalogue as CSV. The malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import re
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    recorded_plans,
    settings,
)
from waypost.plans.ingest import ingest_place_files, ingest_rating_files
from waypost.plans.outputs import Outputs
from waypost.schemas import (
    EXPORT_FILES_SCHEMA,
    LISTING_COLUMNS,
    PLACES_SCHEMA,
    RATING_VALUES_SCHEMA,
)
from waypost.sources.exports import (
    PLACE_HEADER,
    RATING_HEADER,
    parse_listings,
    read_export_files,
    split_lines,
    split_records,
)
from waypost.sources.screened import ValidationCounts
from waypost.sources.tables import InputError, read_validated

EDGE_CASE_FRAGMENTS = [
    "a",
    "é",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "#",
    "N/A",
    "\xa0",
    "\U0001f600",
]


def make_edge_case_rows(n_columns: int, n_rows: int) -> list[tuple[str, ...]]:
    rng = Random(n_columns)
    return [
        tuple(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 4)))
            for _ in range(n_columns)
        )
        for _ in range(n_rows)
    ]


def as_csv(rows, header: str = PLACE_HEADER) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return f"{header}\r\n{buffer.getvalue()}"


def parse_csv_text(spark, text: str):
    return parse_listings(
        split_records(create_df(spark, [(1, text)], EXPORT_FILES_SCHEMA))
    )


def write_landing_files(landing_dir, **files: str) -> str:
    landing_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (landing_dir / f"{name.removeprefix('file_')}.csv").write_bytes(text.encode())
    return str(landing_dir)


def test_csv_writer_output_round_trips(spark):
    rows = make_edge_case_rows(7, 1500)
    assert_same_rows(
        parse_csv_text(spark, as_csv(rows)).select(*LISTING_COLUMNS),
        [[value or None for value in row] for row in rows],
    )


def test_million_character_field_is_not_truncated(spark):
    row = ("Inns", "Long", 'say "hi",\n' * 100_000, "A", "d", "e", "f")
    assert_same_rows(
        parse_csv_text(spark, as_csv([row])).select(*LISTING_COLUMNS), [row]
    )


@pytest.mark.parametrize(
    "record",
    [
        "a,b,c,d,e,f",
        "a,b,c,d,e,f,g,",
        'a,b,c,d,e,f,"cut\n',
        'a,b,c,d,e,f,"cut""',
        'a,"b"x,c,d,e,f,g',
        " ",
    ],
)
def test_malformed_records_preserve_raw_text(spark, record):
    parsed = parse_csv_text(spark, f"{PLACE_HEADER}\n1,2,3,4,5,6,7\n\n{record}")
    assert_same_rows(
        parsed.select("place_type", "malformed_record"), [("1", None), (None, record)]
    )


def test_ingests_place_files(spark, tmp_path):
    source = write_landing_files(
        tmp_path / "in",
        file_7=f'\N{BOM}{PLACE_HEADER}\r\nInns,"Two\r\nLines",a"b\\,,,, \r\nshort\r\n',
        file_8=f'{PLACE_HEADER}\nInns,Cut,"1, Qu',
        file_9=PLACE_HEADER,
    )
    outputs = Outputs(spark, tmp_path / "out")
    assert ingest_place_files(source, outputs) == ValidationCounts(
        accepted=1, quarantined=2
    )
    assert_same_rows(
        outputs.listings.accepted(),
        [(7, "Inns", "Two\r\nLines", 'a"b\\', None, None, None, " ", None)],
    )
    assert_same_rows(
        outputs.listings.quarantined().select("file_id", "malformed_record"),
        [(7, "short"), (8, 'Inns,Cut,"1, Qu')],
    )


def test_ingests_rating_files(spark, tmp_path):
    source = write_landing_files(
        tmp_path / "in",
        file_1=f"{RATING_HEADER}\r\n5000000000,2,4.5\r\n1,2,9\n\n{RATING_HEADER}\n1,2",
    )
    outputs = Outputs(spark, tmp_path / "out")
    assert ingest_rating_files(source, outputs) == ValidationCounts(
        accepted=1, quarantined=3
    )
    assert_same_rows(
        outputs.ingested_ratings.accepted().select(*RATING_VALUES_SCHEMA.names),
        [(5_000_000_000, 2, 4.5)],
    )
    assert_same_rows(
        outputs.ingested_ratings.quarantined().select("status", "line"),
        [("off_scale", "1,2,9"), ("malformed", RATING_HEADER), ("malformed", "1,2")],
    )


@pytest.mark.parametrize("split", [split_records, split_lines])
def test_partitioned_read_matches_whole_file_read(spark, tmp_path, split):
    rng = Random(3)
    malformed_texts = (
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "\r", "a", " "], k=300))
        for _ in range(40)
    )
    texts = [
        as_csv(make_edge_case_rows(7, 1500)),
        *(f"{PLACE_HEADER}\n{text}end" for text in malformed_texts),
    ]
    source = write_landing_files(
        tmp_path / "in", **{f"file_{n}": text for n, text in enumerate(texts)}
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_export_files(spark, source, PLACE_HEADER)
        assert (
            lines.filter("file_id = 0")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 4
        )
        assert_same_rows(
            split(lines), split(create_df(spark, enumerate(texts), EXPORT_FILES_SCHEMA))
        )


def test_line_windows_partition_by_block_even_when_field_spans_blocks(spark, tmp_path):
    rows = [
        *make_edge_case_rows(7, 200),
        ("Inns", "Long", 'say "hi",\n' * 3_000, "A", "d", "e", "x" * 20_000),
    ] * 2
    source = write_landing_files(tmp_path / "in", file_1=as_csv(rows))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "8k"}
    ), recorded_plans() as plans:
        records = split_records(read_export_files(spark, source, PLACE_HEADER))
        plans.append(get_executed_plan(records))
        assert_same_rows(parse_listings(records), parse_csv_text(spark, as_csv(rows)))
    line_windows = re.findall(
        r"windowspecdefinition\(([^()]*), order#\d+L ASC", "".join(plans)
    )
    assert line_windows and all(
        re.fullmatch(r"path#\d+, block#\d+L", keys) for keys in line_windows
    )


def test_rejects_files_with_unexpected_header(spark, tmp_path):
    with pytest.raises(InputError, match="has the columns Type,Name"):
        ingest_place_files(
            write_landing_files(tmp_path / "in", file_1="Type,Name\nInns,Mill\n"),
            Outputs(spark, tmp_path / "out"),
        )


def test_catalogue_export_round_trips(spark, tmp_path):
    rows = [
        (2**40 + index, *row) for index, row in enumerate(make_edge_case_rows(9, 1500))
    ]
    export = Outputs(spark, tmp_path).places_csv
    export.replace(create_df(spark, rows[:1], PLACES_SCHEMA))
    export.replace(create_df(spark, rows, PLACES_SCHEMA))
    expected = [[value or None for value in row] for row in rows]
    assert_same_rows(export.read(), expected)
    assert_same_rows(read_validated(spark, export.path, PLACES_SCHEMA), expected)


def test_reads_catalogue_with_registry_column_names(spark, tmp_path):
    row = (
        "Inns",
        "Mill",
        '"Old" Quay, 1',
        "A",
        "Kel",
        "East",
        "Board",
        "Ostra",
        "inns stay",
    )
    source = write_landing_files(
        tmp_path / "in",
        catalogue=as_csv([(*row, 12)], f"{PLACE_HEADER},City,Tags,place_id"),
    )
    assert_same_rows(
        read_validated(spark, f"{source}/catalogue.csv", PLACES_SCHEMA), [(12, *row)]
    )
