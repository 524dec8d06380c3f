"""Tests for column expressions, checked against hand-picked cases and Python's string methods."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from waypost.functions.draws import SeededRandom
from waypost.functions.listings import (
    extract_city,
    tag_list,
    tag_set,
    tags_of,
    slugify_type,
)
from waypost.functions.numeric import two_decimals
from waypost.functions.ratings import AffinityWeights, round_to_half_step
from waypost.functions.text import strip, title_case, mark_word_boundaries


def evaluate(spark, expression, rows, schema="text string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_df(spark, rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, cases, schema="text string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def random_texts(alphabet: str, max_length: int, n: int = 2000) -> list[str]:
    rng = Random(max_length)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(n)
    ]


def test_extract_city_returns_last_address_segment_without_trailing_number(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        " , ,": "Unknown",
        "a, 12345": "Unknown",
        "No 1, Ferry Road, VELTHAL 03": "Velthal",
        "VELTHAL 03 04": "Velthal 03",
        "x, ja-ela": "Ja-Ela",
        "x, o'brien st, ": "O'Brien St",
        "x,\xa0ostra\n 12 ": "Ostra",
        "x, ÉLISABETH 3rd": "Élisabeth 3Rd",
        "x,\tnew  ostra\t": "New  Ostra",
        "q, ǆungla ß": "ǅungla Ss",
        "x, острА٣": "Остра",
        "x, \U0001f600kel": "\U0001f600Kel",
    }
    assert_evaluates_to(spark, extract_city("text"), cases)


def test_extract_city_handles_very_long_addresses(spark):
    addresses = [
        "Lane, " * 100_000 + "kel 7" + ", " * 100_000,
        "x," + " " * 200_000 + "kel" + " " * 200_000 + "7" * 200_000,
    ]
    assert evaluate(spark, extract_city("text"), addresses) == ["Kel", "Kel"]


def test_title_case_and_strip_match_python(spark):
    texts = random_texts("aBßǆİéЖ中3'-_ \t\n\xa0\u2003", 9)
    assert evaluate(spark, title_case("text"), texts) == [
        text.title() for text in texts
    ]
    assert evaluate(spark, strip("text"), texts) == [text.strip() for text in texts]


def test_slugify_type(spark):
    cases = {
        None: "unknown",
        "": "unknown",
        "Spa & Bath Houses": "spa-and-bath-houses",
        "\tTea  Rooms\xa0": "tea--rooms",
    }
    assert_evaluates_to(spark, slugify_type("text"), cases)


def test_tags_require_whole_word_match_in_name_or_type(spark):
    cases = {
        (None, None): "unknown",
        (
            "Coral Bay Thai Grill",
            "Restaurants",
        ): "asian-cuisine beach grill restaurants",
        ("Anything", "Travel Agents"): "tour-operator travel-agents",
        ("Tea_Leaf Bar24 Barré Shops", "Inns"): "inns",
        ("SEA-VIEW\tspa", "Restaurant"): "beach restaurant wellness",
    }
    assert_evaluates_to(
        spark, tags_of("name", "type"), cases, "name string, type string"
    )


def test_tags_support_custom_keywords(spark):
    assert_evaluates_to(
        spark,
        tags_of("text", F.lit("Inns"), {"old": "fort mill"}),
        {"Mill Hotel": "inns old", "Sea Hotel": "inns"},
    )


def test_parses_stored_tags_as_list_and_set(spark):
    assert_evaluates_to(
        spark, tag_list("text"), {None: [], "": [], " b  a b": ["b", "a", "b"]}
    )
    assert_evaluates_to(
        spark, tag_set("text"), {None: [], " b  a b B": ["B", "a", "b"]}
    )


def test_word_boundary_markers_match_whole_phrases_only(spark):
    def contains_whole_phrase(text: str, phrase: str) -> bool:
        padded = f" {text.lower()} "
        starts = [
            i
            for i in range(1, len(padded) - len(phrase))
            if padded.startswith(phrase.lower(), i)
        ]
        return any(
            not any(
                c.isalnum() or c == "_"
                for c in (padded[i - 1], padded[i + len(phrase)])
            )
            for i in starts
        )

    pairs = [
        pair
        for pair in zip(random_texts("aZ_é .(", 10), random_texts("Az .(", 3))
        if pair[1]
    ]
    actual = evaluate(
        spark,
        mark_word_boundaries("text").contains(mark_word_boundaries("phrase")),
        pairs,
        "text string, phrase string",
    )
    assert actual == [contains_whole_phrase(*pair) for pair in pairs]
    assert any(actual)


def test_two_decimals_rounds_half_away_from_zero(spark):
    cases = {
        4.125: "4.13",
        -4.125: "-4.13",
        3.0: "3.00",
        1234567.5: "1234567.50",
        -0.001: "0.00",
        1e22: f"{10**22}.00",
    }
    assert_evaluates_to(spark, two_decimals("x"), cases, "x double")


def test_round_to_half_step_clamps_to_rating_scale(spark):
    assert_evaluates_to(
        spark,
        round_to_half_step(F.col("x")),
        {-3.0: 1.0, 2.24: 2.0, 2.26: 2.5, 4.9: 5.0, 8.0: 5.0},
        "x double",
    )


def test_affinity_weight(spark):
    cases = {
        (None, None, None, None, None): 1,
        ("Inns|Inns", "Kel", "Inns", "Kel", "A"): 7,
        ("Tea| Inns", "Kel", "Inns", "kel", "a"): 1,
        ("Tea|Inns", "N/A", "Inns", "N/A", "B"): 6,
    }
    schema = "preferred_types string, home_district string, place_type string, district string, grade string"
    assert_evaluates_to(spark, AffinityWeights().weight(), cases, schema)


def test_seeded_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = SeededRandom(42, ("id",))
    columns = [rng.uniform("a"), rng.uniform("b"), rng.normal("c"), rng.index("d", 6)]
    uniform_a, uniform_b, normal, indices = np.array(
        spark.range(20_000).select(*columns).collect()
    ).T
    assert 0 <= uniform_a.min() and uniform_a.max() < 1
    assert (uniform_a.mean(), normal.mean(), normal.std()) == pytest.approx(
        (0.5, 0, 1), abs=0.02
    )
    assert abs(np.corrcoef(uniform_a, uniform_b)[0, 1]) < 0.03
    assert set(indices) == {1, 2, 3, 4, 5, 6}
