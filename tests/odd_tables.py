"""Small synthetic input tables covering nulls, duplicates, ties, skewed keys and edge-case text."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from waypost.sources.exports import PLACE_HEADER, RATING_HEADER

NAN, INFINITY = float("nan"), float("inf")

TYPES = [
    None,
    "",
    "null",
    "Inns",
    "inns",
    " Inns ",
    "Spa & Bath Houses",
    "Tea Rooms",
    "district",
    "a.b `c`",
    "\xa0Étapes",
]
NAMES = [
    None,
    "",
    " ",
    "Sea Breeze",
    "SEA BREEZE",
    " Sea Breeze ",
    "Tea_Leaf Bar24",
    'The "Old" Pub, Ltd.',
    "Café\tArt",
    "B&B (Pvt) Ltd",
    "x(pvt) ltd",
    "Mill & Sons co.",
    "Чай spa",
    "ｚ",
    "\U0001f600",
    "back\\slash",
]
ADDRESSES = [
    None,
    "",
    " , ,",
    "1, Quay, VELTHAL 03",
    "1 Quay Velthal 03",
    " 1, Quay, VELTHAL 03",
    "x, d'orv-kel 3rd, ",
    'The "Annexe",\n2 Hill,\xa0ostra\t12 ',
    "two\r\nlines",
    "x, 12345",
    "N/A",
    "Long Lane, " * 300 + "straße",
]
GRADES = ["A", "A", "B", "C", "Unrated", "a", " A", "", "Mill Lane"]
DISTRICTS = ["Hot"] * 12 + [
    "Cold",
    "Cold",
    "Mild",
    "Mild",
    "cold",
    "Unknown",
    "N/A",
    "",
    "ｚ",
    "\U0001f600",
]
TAGS = ["pool", "pool", "view", "view", "Pool", "pets", "crèche", "wifi", ""]
KEYWORDS = [
    "sea",
    "SEA",
    "sea breeze",
    "(pvt) ltd",
    "b&b",
    "&",
    "& sons",
    "co.",
    "ltd.",
    "café",
    "cafe",
    "",
    " ",
    "tea",
    "pub, ltd",
]
PREFERENCES = [
    None,
    "",
    "Inns",
    "Inns|Tea Rooms",
    "Inns|Inns",
    "Tea Rooms| Inns |null",
    "Nothing|",
    "Spa & Bath Houses|inns",
]
RATING_LINES = [
    "1,2,3.5",
    "007,9223372036854775807,5",
    "1,9223372036854775808,3",
    "1,2,0.99",
    "1,2,-1",
    "1,2,NaN",
    "1,2,",
    "1,2",
    "1,2,3,4",
    " 1,2,3",
    '"1",2,3',
    "-1,2,3",
    "1,2.0,3",
    "1;2;3",
    "1,2,3.",
    "١,2,3",
    "",
    RATING_HEADER,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice
    place_ids = [*range(8, 150), 2**33, 2**53 - 1]
    user_ids = [*range(5, 60), 2**40]

    def make_listing() -> tuple:
        areas = [None, " Hot ", *DISTRICTS], [None, "", "East", "West"], [None, "Board"]
        return tuple(map(pick, (TYPES, NAMES, ADDRESSES, [None, *GRADES], *areas)))

    def make_place(place_id: int) -> tuple:
        place_type, name, address, _, _, division, authority = make_listing()
        district = (
            pick(DISTRICTS) if rng.random() < 0.85 else f"Stray Street {place_id}"
        )
        tags = (
            " ".join(rng.choices(TAGS, k=pick([0, 1, 1, 1, 2, 3, 7])))
            if rng.random() < 0.95
            else None
        )
        city = pick([None, "", "Unknown", "Ostra", "Velthal", "ostra", "Kel"])
        return (
            place_id,
            place_type,
            name,
            address,
            pick(GRADES),
            district,
            division,
            authority,
            city,
            tags,
        )

    def pick_skewed_id(ids: list[int]) -> int | None:
        return ids[0] if rng.random() < 1 / 3 else pick([None, 999, *ids])

    def pick_event_time() -> datetime:
        return datetime(2025, 2, 24) + timedelta(
            days=pick([0, 1, 4, 8, 13, 22]), hours=pick([0, 2.5, 23.999])
        )

    def pick_arrival_delay() -> timedelta:
        return timedelta(hours=pick([0, 1, 1, 30, 168, 168.001, 400, -500]))

    def make_rating() -> tuple:
        rated_at = pick_event_time()
        value = pick(
            [1.0, 2.5, 3.25, 4.0, 4.5, 5.0] * 4 + [None, NAN, 0.5, 5.5, INFINITY]
        )
        return (
            pick_skewed_id(user_ids),
            pick_skewed_id(place_ids),
            value,
            pick([rated_at] * 15 + [None]),
            rated_at + pick_arrival_delay(),
        )

    def make_update(update_id: int) -> tuple:
        changed_at = pick_event_time()
        return (
            update_id,
            *make_listing(),
            pick([None, False, False, True]),
            changed_at,
            changed_at + pick_arrival_delay(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_place_csv() -> str:
        line_ending = pick(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows(
            (*make_listing(), "extra")[: pick([7] * 9 + [0, 6, 8])]
            for _ in range(pick([0, 10, 40]))
        )
        malformed_tail = pick(
            ["", "", 'Inns,Cut,"1, Qu', 'a,b,c,d,e,f,"open', 'a,b"c,d\\,e,f,g,h']
        )
        return (
            pick(["", "\ufeff"])
            + PLACE_HEADER
            + line_ending
            + buffer.getvalue()
            + malformed_tail
        )

    place_texts = [make_place_csv() for _ in range(8)] + ["", PLACE_HEADER]
    rating_texts = [
        pick(["\n", "\r\n"]).join([RATING_HEADER, *rng.choices(RATING_LINES, k=n)])
        for n in (0, 30, 60)
    ]
    scores = [
        1.0,
        4.125,
        4.125,
        -2.375,
        3.5,
        2.0078125,
        1234567.5,
        None,
        NAN,
        INFINITY,
        -INFINITY,
    ]
    return {
        "raw_places": with_duplicates([make_listing() for _ in range(300)]),
        "place_files": list(enumerate([*place_texts, place_texts[1]], start=3)),
        "places": [
            make_place(place_id) for place_id in rng.sample(place_ids, len(place_ids))
        ],
        "place_updates": with_duplicates(
            [make_update(update_id) for update_id in range(160)]
        ),
        "travellers": [
            (user_id, pick([None, "Nowhere", *DISTRICTS]), pick(PREFERENCES))
            for user_id in [*user_ids, 61, 62]
        ],
        "ratings": with_duplicates([make_rating() for _ in range(1500)]),
        "rating_files": list(enumerate([*rating_texts, ""])),
        "candidate_scores": with_duplicates(
            [
                (
                    pick_skewed_id(user_ids) or 998,
                    pick_skewed_id(place_ids),
                    pick(scores),
                )
                for _ in range(500)
            ]
        ),
        "districts": [
            ("Hot", "North"),
            ("Cold", "North"),
            ("Mild", "Unknown"),
            ("Empty", "South"),
        ],
        "tag_rules": [
            (rule_id, keyword, pick(["one", "two", "three"]))
            for rule_id, keyword in enumerate(KEYWORDS * 2)
        ],
    }


def make_clustered_ratings(seed: int = 11) -> list[tuple]:
    """Generate ratings for two user clusters, each preferring a different half of the places.

    The last few users only start rating late in the period. Duplicate and invalid rows are included.
    """
    rng, start = Random(seed), datetime(2025, 1, 1)
    users = [*range(-3, 70), 2**40, 2**40 + 2**32]
    places = [*range(38), 2**33, 2**33 + 2**32]
    rows = []
    for user_index, user in enumerate(users):
        for place_index, place in rng.choices(list(enumerate(places)), k=30):
            rating = (4.5 if (user_index + place_index) % 2 else 1.5) + rng.choice(
                [-0.5, 0, 0.5]
            )
            rated_at = start + timedelta(days=rng.uniform(50 if user > 66 else 0, 60))
            rows.append((user, place, rating, rated_at, rated_at))
    far_future = start + timedelta(days=9000)
    invalid_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 1, None),
        (1, 1, NAN),
        (999, 999, 99.0),
    ]
    return [
        *rows,
        *rows[:20],
        (1, 1, 1.5, None, start),
        *((*row, far_future, far_future) for row in invalid_rows),
    ]
