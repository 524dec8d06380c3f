"""Tests against hand-computed or brute-force results, independent of the library's reference SQL."""

from __future__ import annotations

from math import log2, sqrt
from random import Random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, write_tables
from waypost.operators import overlaps, similarity, tiles
from waypost.queries import all_queries
from waypost.schemas import RATING_VALUES_SCHEMA

QUERIES = all_queries()

# Maps each standard tag to its space-separated keywords.
KEYWORDS = {
    "beach": "beach sea bay coral coast hikkaduwa bentota negombo",
    "asian-cuisine": "thai chinese japanese indian italian korean french asian",
    "grill": "grill bbq barbecue steak",
    "cafe": "bakery bake cafe coffee tea",
    "wellness": "spa ayurveda wellness massage herbal",
    "garden": "spice garden herb",
    "watersport": "dive diving surf water jet ski raft boat",
    "tour-operator": "travel tour tours holiday vacation trip expedition",
    "stay": "hotel resort inn lodge hostel villa",
    "shopping": "handicraft craft gem silver gift shop store art batik",
    "restaurant": "restaurant kitchen food dine dining bistro eatery",
    "nightlife": "pub bar whiskey wine cocktail",
}
PLACES = [
    {
        "place_id": 1,
        "district": "Kel",
        "division": "East",
        "grade": "A",
        "place_type": "Inns",
        "tags": "sea sea spa",
    },
    {
        "place_id": 2,
        "district": "Kel",
        "division": "East",
        "grade": "a",
        "place_type": "Inns",
        "tags": " sea",
    },
    {"place_id": 3, "district": "Kel", "grade": "A"},
    {
        "place_id": 4,
        "district": "Nowhere",
        "division": "East",
        "grade": "B",
        "place_type": "Inns",
        "tags": "spa Sea",
    },
]
CANDIDATES = [
    (1, 1, 4.0),
    (1, 2, 5.0),
    (1, 1, 1.0),
    (1, 9, 4.0),
    (2, 1, 3.0),
    (2, 3, None),
    (3, 1, 2.0),
]


def test_every_standard_keyword_maps_to_its_tag(spark, tmp_path):
    tag_by_word = {
        word: tag for tag, words in KEYWORDS.items() for word in words.split()
    }
    data_dir = write_tables(
        tmp_path,
        raw_places=[{"place_name": word, "place_type": "a"} for word in tag_by_word],
    )
    assert_same_rows(
        QUERIES["derive_tags"](spark, data_dir),
        [(word, "a", f"a {tag}") for word, tag in tag_by_word.items()],
    )


def test_area_rollup(spark, tmp_path):
    assert_same_rows(
        QUERIES["area_rollup"](
            spark, write_tables(tmp_path, places=PLACES, districts=[("Kel", "North")])
        ),
        [
            ("division", "North", "Kel", "East", 2, 1, 1 / 2),
            ("division", "North", "Kel", None, 1, 1, 1.0),
            ("division", "Unknown", "Nowhere", "East", 1, 0, 0.0),
            ("district", "North", "Kel", None, 3, 2, 2 / 3),
            ("district", "Unknown", "Nowhere", None, 1, 0, 0.0),
            ("province", "North", None, None, 3, 2, 2 / 3),
            ("province", "Unknown", None, None, 1, 0, 0.0),
            ("all", None, None, None, 4, 2, 2 / 4),
        ],
    )


def test_district_top_tags(spark, tmp_path):
    assert_same_rows(
        QUERIES["district_top_tags"](spark, write_tables(tmp_path, places=PLACES)),
        [
            ("Kel", 1, "sea", 2, 2 / 3, (2 / 3) / (2 / 4)),
            ("Kel", 2, "spa", 1, 1 / 3, (1 / 3) / (2 / 4)),
            ("Nowhere", 1, "Sea", 1, 1.0, 1 / (1 / 4)),
            ("Nowhere", 2, "spa", 1, 1.0, 1 / (2 / 4)),
        ],
    )


def test_recommendation_hit_rates(spark, tmp_path):
    ratings = [
        (1, 1, 4.0),
        (1, 1, 5.0),
        (1, 9, 5.0),
        (1, 4, 4.5),
        (1, 2, 3.5),
        (2, 3, 5.0),
        (3, 1, 6.0),
    ]
    data_dir = write_tables(tmp_path, candidate_scores=CANDIDATES, ratings=ratings)
    ndcg = (1 / log2(3) + 1 / 2) / (1 + 1 / log2(3) + 1 / 2)
    assert_same_rows(
        QUERIES["recommendation_hit_rates"](spark, data_dir),
        [(1, 3, 2, 2 / 10, 2 / 3, ndcg), (2, 1, 0, 0.0, 0.0, 0.0)],
    )


def test_recommendation_coverage(spark, tmp_path):
    assert_same_rows(
        QUERIES["recommendation_coverage"](
            spark, write_tables(tmp_path, candidate_scores=CANDIDATES, places=PLACES)
        ),
        [
            ("Kel", "Inns", 2, 2, 1.0, 4, 3),
            ("Kel", None, 1, 0, 0.0, 0, 0),
            ("Nowhere", "Inns", 1, 0, 0.0, 0, 0),
        ],
    )


def test_similarity_counts_heavy_users_without_pair_explosion(spark, monkeypatch):
    rng = Random(5)
    histories = [
        {0, *rng.choices(range(300), range(300, 0, -1), k=80 if user < 200 else 4)}
        for user in range(600)
    ]
    raters = {
        place: {user for user, rated in enumerate(histories) if place in rated}
        for place in set().union(*histories)
    }
    expected = []
    for place, place_raters in raters.items():
        overlap_counts = {
            other: len(place_raters & users)
            for other, users in raters.items()
            if other != place
        }
        scores = {
            other: n / sqrt(len(place_raters) * len(raters[other]))
            for other, n in overlap_counts.items()
            if n >= 2
        }
        top_places = sorted(
            scores, key=lambda other: (-round(scores[other], 9), other)
        )[:10]
        expected += [
            (place, rank, other, overlap_counts[other], scores[other])
            for rank, other in enumerate(top_places, 1)
        ]

    original_partner_lists = overlaps.partner_lists
    original_spread = tiles.Tiling.spread
    partner_counts = []
    tile_sizes = []

    def partner_lists_spy(visits):
        partner_counts.append(
            original_partner_lists(visits).agg(F.sum(F.size("partners"))).first()[0]
        )
        return original_partner_lists(visits)

    def spread_spy(tiling, routed_df):
        tile_sizes.append(
            routed_df.groupBy(*tiling.key).count().agg(F.max("count")).first()[0]
        )
        return original_spread(tiling, routed_df)

    monkeypatch.setattr(similarity, "PROLIFIC_FROM", 40)
    monkeypatch.setattr(tiles, "TILE_SIZES", {"query": 64, "item": 64})
    monkeypatch.setattr(overlaps, "partner_lists", partner_lists_spy)
    monkeypatch.setattr(tiles.Tiling, "spread", spread_spy)
    ratings = create_df(
        spark,
        [(user, place, 3.0) for place, users in raters.items() for user in users],
        RATING_VALUES_SCHEMA,
    )
    assert_same_rows(similarity.find_similar_by_raters(ratings), expected)
    assert sum(partner_counts) <= 400 * 10
    assert max(tile_sizes) <= 2 * 64
