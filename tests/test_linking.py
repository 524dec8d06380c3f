"""Tests for record linkage of listings into businesses. All names and typos are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

from tests.support import create_df
from waypost.operators.linking import link_businesses
from waypost.queries.cleaning import link_same_business
from waypost.schemas import LISTINGS_SCHEMA

BUSINESSES = [
    {
        ("Harbour Lights Inn", "12, Ferry Quay, Ostra"),
        ("HARBOUR LIGHTS INN", "12 Ferry Quay , Ostra."),
        ("Harbor Lights Inn", "12, Ferry Quay, Ostra"),
        ("Harbor Lihgts Inn", "12, Ferry Quay, Ostra"),
        ("Harbour Lights Inn", "12, Ferry Quay, Ostre"),
    },
    {("Harbour Lights Inn", "13, Ferry Quay, Ostra")},
    {("Harbour Lights Inn", "1/2, Ferry Quay, Ostra")},
    {
        ("Harbour Lights Inn", "12-A, Ferry Quay, Ostra"),
        ("Harbour Lights Inn", "12a, Ferry Quay, Ostra"),
    },
    {("Harbour Lights Inn", "12-B, Ferry Quay, Ostra")},
    {("Harbour Lights Inn", "12, Ferry Quay, Velthal")},
    {("Harbour Lights Inn 2", "12, Ferry Quay, Ostra")},
    {("Ferry Bakery", "12, Ferry Quay, Ostra")},
    {("Spa", "4, Mill Lane, Kel")},
    {("Sea", "4, Mill Lane, Kel")},
    {("Harbour Lights Inn", None)},
    {("Harbor Lights Inn", None)},
    {("Harbour Lights Inn", "N/A")},
    {("Harbor Lights Inn", "N/A")},
    {(None, None)},
]


def collect_business_groups(linked) -> set[frozenset]:
    groups = defaultdict(set)
    for row in linked:
        groups[row.business_id].add((row.place_name, row.address))
    return set(map(frozenset, groups.values()))


def test_links_typo_variants_but_not_separate_branches(spark):
    listings = [
        {"place_name": name, "address": address}
        for business in BUSINESSES
        for name, address in business
    ]
    linked = link_businesses(create_df(spark, listings * 2, LISTINGS_SCHEMA)).collect()
    assert collect_business_groups(linked) == set(map(frozenset, BUSINESSES))
    assert sorted(row.listing_id for row in linked) == list(range(1, len(listings) + 1))
    assert all(row.n_rows == 2 and row.business_id <= row.listing_id for row in linked)


def test_links_match_brute_force_pairwise_comparison(spark, tiny_dir):
    def normalise(text: str | None) -> str:
        return "".join(filter(str.isalnum, (text or "").lower()))

    def get_deletion_variants(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}

    def is_match(left, right) -> bool:
        names, addresses = (
            {normalise(row[field]) for row in (left, right)}
            for field in ("place_name", "address")
        )
        numbers = {
            tuple(re.findall(r"\d+", f"{row.place_name} {row.address}"))
            for row in (left, right)
        }
        if (
            (names | addresses) & {"", "na"}
            or len(numbers) > 1
            or min(len(names), len(addresses)) > 1
        ):
            return False
        return all(
            set.intersection(*map(get_deletion_variants, texts))
            for texts in (names, addresses)
        )

    linked = link_same_business(spark, tiny_dir).collect()
    groups = {
        row.listing_id: frozenset({(row.place_name, row.address)}) for row in linked
    }
    for left, right in filter(lambda pair: is_match(*pair), combinations(linked, 2)):
        merged = groups[left.listing_id] | groups[right.listing_id]
        groups = {
            listing_id: merged if group <= merged else group
            for listing_id, group in groups.items()
        }
    assert collect_business_groups(linked) == set(groups.values())
    assert len(collect_business_groups(linked)) < len(linked)
