"""Tests for cleaning raw listings into a catalogue, using hand-written rows."""

from __future__ import annotations

from itertools import permutations

from tests.support import assert_same_rows, create_df
from waypost.operators.cleaning import build_catalogue, clean_fields, dedupe
from waypost.operators.repair import suggest_districts
from waypost.schemas import DISTRICTS_SCHEMA, LISTINGS_SCHEMA, PLACES_SCHEMA


def test_defaults_replace_only_nulls_and_configured_null_markers(spark):
    listings = create_df(
        spark,
        [{"district": district, "grade": "N/A"} for district in (None, " ", " N/A ")],
        LISTINGS_SCHEMA,
    )
    assert_same_rows(
        clean_fields(listings).select("district"), [("Unknown",), ("",), ("N/A",)]
    )
    assert_same_rows(
        clean_fields(listings, ["", "N/A"]).select("district", "grade"),
        [("Unknown", "Unrated")] * 3,
    )


def test_dedupe_keeps_most_complete_record_regardless_of_order(spark):
    most_complete = ("Spas", "Mill", None, "B", "North", "East", None)
    duplicates = [
        most_complete,
        ("Inns", "Mill", None, "Unrated", "Unknown", "East", "Board"),
        (None, "Mill", None, "A", "North"),
    ]
    for rows in permutations(duplicates):
        assert_same_rows(
            dedupe(create_df(spark, rows, LISTINGS_SCHEMA)), [(*most_complete, 3)]
        )


def test_catalogue_ids_follow_code_point_order_with_nulls_first(spark):
    names = ["b", " b ", "B", None, "", "\U0001f600", "ｚ", None]
    places, n_places = build_catalogue(
        create_df(spark, [{"place_name": name} for name in names], LISTINGS_SCHEMA)
    )
    assert n_places == 6
    assert_same_rows(
        places.select("place_id", "place_name"),
        enumerate([None, "", "B", "b", "ｚ", "\U0001f600"], 1),
    )


def test_suggests_district_from_area_with_highest_agreement(spark):
    areas = [
        ("North", "Ostra", "Upper"),
        ("North", "Ostra", None),
        ("South", "Ostra", "Lower"),
        ("South", "Unknown", None),
        ("Mill Lane", "Ostra", "Lower"),
        ("N/A", "Ostra", None),
        ("Unknown", "Unknown", "Elsewhere"),
    ]
    rows = [
        dict(zip(("district", "city", "division"), row), place_id=n)
        for n, row in enumerate(areas)
    ]
    districts = create_df(spark, [("North", "One"), ("South", "Two")], DISTRICTS_SCHEMA)
    assert_same_rows(
        suggest_districts(create_df(spark, rows, PLACES_SCHEMA), districts),
        [
            (4, "Mill Lane", "South", "division", 1, 1.0),
            (5, "N/A", "North", "city", 3, 2 / 3),
            (6, "Unknown", None, None, None, None),
        ],
    )
