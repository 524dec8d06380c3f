"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, read_sample_table
from tests.support import assert_same_rows, get_executed_plan
from waypost.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact,
)
from waypost.llm.queries import personal_data_report

TEXT_FRAGMENTS = [
    "4111 1111 1111 1111",
    "4111111111111112",
    "a@b.c",
    "x.y",
    "@",
    "+1 (202) 555-0100",
    "10.0.0.255",
    "256",
]
TEXT_FRAGMENTS += [
    ".",
    " ",
    "-",
    "+",
    "0",
    "7",
    "é",
    "\U0001f600",
    "\n",
    "order ",
    "٣",
    "0001.2.3.4",
]


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in "0123456789"]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    checksum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(text: str | None) -> tuple:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    counts = [
        sum(rule_index == i for _, rule_index, _ in matches)
        for i in range(len(REFERENCE_RULES))
    ]
    return (
        *counts,
        sha256(",".join(span for *_, span in sorted(matches)).encode()).hexdigest(),
    )


def test_report_matches_regex_reference(spark, tiny_dir, tmp_path):
    rng = Random(1)
    texts = [None, "", *read_sample_table(tiny_dir, "documents").text]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(3000)
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "a@b.c")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_report(spark, tmp_path)
    assert_same_rows(
        report.drop("spans", "top_score"),
        [(doc_id, *reference_report(text)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_executed_plan(report)


def test_checksums_reject_a_changed_digit():
    assert passes_luhn("79927398713") and not passes_luhn("79927398723")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB82WEST12345698765433"
    )


def test_checksums_and_context_determine_spans_and_scores(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.7)],
        "IBAN GB82WEST12345698765432": [("iban", 0.95)],
        "IBAN GB82WEST12345698765433": [],
        "ticket 219-09-9999": [],
        "SSN: 219-09-9999": [("ssn", 0.65)],
        "SSN: 666-09-9999": [],
        "social insurance 046 454 286": [("sin", 0.65)],
        "call (202) 555-0100": [("local_number", 0.65)],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        "server 1.2.3.4": [("ip", 1.0)],
    }
    actual = find_personal_data(create_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, round(span.score, 6)) for span in row.spans]
        for row in actual
    } == cases


def test_very_long_words_and_numbers_take_linear_time(spark):
    texts = [
        "a" * 1_000_000 + " @x 1.2.3.4",
        "1" * 1_000_000 + " .2.3.4 a@b.c",
        "0" * 10_000 + "1.2.3.4",
    ]
    actual = find_personal_data(
        create_documents_df(spark, enumerate(texts))
    ).selectExpr("doc_id", "spans.kind", "spans.end")
    assert_same_rows(
        actual,
        [(n, [kind], [len(texts[n])]) for n, kind in enumerate(["ip", "email", "ip"])],
    )


def test_overlapping_spans_are_redacted_once(spark):
    detected = find_personal_data(
        create_documents_df(
            spark, [(1, "é 1.2.3.4@b.cd and 9.9.9.9"), (2, None), (3, "clean")]
        )
    )
    redacted = detected.select("doc_id", redact(F.col("text"), F.col("spans")))
    assert_same_rows(redacted, [(1, "é [email] and [ip]"), (2, None), (3, "clean")])
