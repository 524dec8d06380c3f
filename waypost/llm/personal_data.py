"""Detect personal data (PII) with regex matching, validation and context-based scoring."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import sanitised_text
from waypost.llm.shipping import ship_library

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, score: double>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "score": pa.float64(),
        }
    )
)

CONTEXT_CHARACTERS = 48
CONTEXT_SCORE_ADJUSTMENT = 0.25


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35 and expect 1 mod 97."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


def _is_iban(match: str) -> bool:
    iban = match.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_social_insurance_number(match: str) -> bool:
    return passes_luhn(_extract_digits(match))


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of personal data.

    Matches of ``pattern`` are leftmost and non-overlapping; one that fails ``is_valid`` is dropped
    without retrying its substrings. ``hint`` is an RE2 prefilter that every match must contain, used to
    skip most texts cheaply. ``cues`` are space-separated context words that raise a match's score.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    cues: str


# Lookbehinds and possessive quantifiers keep the first two patterns linear on very long words and numbers.
# These four score high enough to be reported even near a negative context word.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        hint="@[A-Za-z0-9-]",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=bool,
        score=0.9,
        cues="mail email contact write courriel correo",
    ),
    Recogniser(
        "ip",
        hint=r"\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_is_ip,
        score=0.75,
        cues="ip host server client login address adresse dirección",
    ),
    Recogniser(
        "card",
        hint="[0-9](?:[ -]?[0-9]){13}",
        pattern="[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card,
        score=0.8,
        cues="card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    ),
    Recogniser(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_is_phone,
        score=0.75,
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
)
# The IBAN checksum is sufficient on its own. The other formats are too common, so they require a nearby context word.
EXTRA_RECOGNISERS = (
    Recogniser(
        "iban",
        hint="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_valid=_is_iban,
        score=0.7,
        cues="iban account bank transfer konto compte cuenta",
    ),
    Recogniser(
        "ssn",
        hint="-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.4,
        cues="ssn social security taxpayer",
    ),
    Recogniser(
        "sin",
        hint="[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}",
        pattern=r"(?<![\w-]|[0-9] )[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}(?![\w-]| [0-9])",
        is_valid=_is_social_insurance_number,
        score=0.4,
        cues="insurance assurance nas",
    ),
    Recogniser(
        "local_number",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_valid=bool,
        score=0.4,
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
)
RECOGNISERS = CORE_RECOGNISERS + EXTRA_RECOGNISERS

# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial isbn sku dummy placeholder".split()
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind`` and ``score`` of each personal data match in the full text.

    Offsets are zero-based code point indices, and the end is exclusive. Spans are sorted by start, with ties
    in recogniser order; spans of different kinds may overlap. A null or empty text has no spans, and
    runtime is linear in text length. Returns one row per input row, including duplicates, without a
    shuffle. An existing ``spans`` column is overwritten; other columns pass through.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf(SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        candidate_rows = _find_matching_indices(
            texts, "|".join(recogniser.hint for recogniser in recognisers)
        )
        candidate_texts = texts.take(candidate_rows)
        for recogniser in recognisers:
            for row in candidate_rows[
                _find_matching_indices(candidate_texts, recogniser.hint)
            ]:
                spans_by_row[row] += _find_valid_spans(
                    texts[row].as_py(), recogniser, min_score
                )
        return pa.array(
            [sorted(spans, key=lambda span: span["start"]) for spans in spans_by_row],
            ARROW_SPANS_TYPE,
        )

    return docs.withColumn("spans", detect_spans(sanitised_text()))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans are merged and nulls are preserved."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans_by_row.to_pylist()), pa.string()
        )

    return redact_batch(F.make_valid_utf8(text), spans)


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _find_valid_spans(
    text: str, recogniser: Recogniser, min_score: float
) -> Iterator[dict]:
    cues = recogniser.cues.split()
    for match in regex.finditer(recogniser.pattern, text):
        if not recogniser.is_valid(match[0]):
            continue
        start, end = match.span()
        context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        context_words = set(re.findall(r"\w+", context.lower()))
        adjustment_sign = context_words.isdisjoint(
            NEGATIVE_CONTEXT_WORDS
        ) - context_words.isdisjoint(cues)
        score = min(1.0, recogniser.score + CONTEXT_SCORE_ADJUSTMENT * adjustment_sign)
        if score >= min_score:
            yield {"start": start, "end": end, "kind": recogniser.kind, "score": score}


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
