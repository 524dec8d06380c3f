"""Column expressions that extract the city and tags from a listing's free-text fields."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.text import (
    WHITE_SPACE,
    default_if_empty,
    strip,
    title_case,
    split_words,
)

UNKNOWN = "Unknown"
UNRATED = "Unrated"
TOP_GRADE = "A"
GRADES = ("A", "B", "C", UNRATED)

# Maps each of the twelve standard tags to its keywords, which are matched as whole words.
STANDARD_KEYWORDS = {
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

# Matched against the reversed address: skips blank segments, one number and whitespace, then captures the city.
REVERSED_CITY_PATTERN = (
    rf"\A[,{WHITE_SPACE}]*+\p{{Nd}}*+{WHITE_SPACE}*+([^,]*[^,{WHITE_SPACE}])"
)


def extract_city(address: Column | str) -> Column:
    """Return the last non-blank comma-separated segment in title case, with one trailing number removed.

    Reversing the address keeps the regex anchored and linear in the address length.
    """
    city = F.reverse(F.regexp_extract(F.reverse(address), REVERSED_CITY_PATTERN, 1))
    return title_case(default_if_empty(city, UNKNOWN))


def slugify_type(place_type: Column | str) -> Column:
    """The type as a tag: 'Spa & Bath Houses' gives 'spa-and-bath-houses'."""
    normalised = strip(F.lower(default_if_empty(place_type, UNKNOWN)))
    return F.replace(F.translate(normalised, " ", "-"), F.lit("&"), F.lit("and"))


def listing_text(place_name: Column | str, place_type: Column | str) -> Column:
    """Concatenate the name and type, separated by a space, for keyword matching."""
    return F.concat_ws(
        " ", F.coalesce(place_name, F.lit("")), F.coalesce(place_type, F.lit(""))
    )


def tags_of(
    place_name: Column | str,
    place_type: Column | str,
    keywords: Mapping[str, str] = STANDARD_KEYWORDS,
) -> Column:
    """Return the type slug and every tag with a keyword in the name or type, sorted and space-separated."""
    tags_by_word = defaultdict(list)
    for tag, tag_keywords in keywords.items():
        for word in tag_keywords.split():
            tags_by_word[word].append(tag)
    tag_lookup = F.from_json(
        F.lit(json.dumps(tags_by_word)), "map<string, array<string>>"
    )
    matched_tags = F.transform(
        split_words(listing_text(place_name, place_type)),
        lambda word: F.coalesce(tag_lookup[word], F.array()),
    )
    return F.array_join(
        F.sort_array(
            F.array_union(F.array(slugify_type(place_type)), F.flatten(matched_tags))
        ),
        " ",
    )


def tag_list(tags: Column | str = "tags") -> Column:
    """Split on spaces into non-empty tags, preserving order and duplicates. Null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(tags, F.lit("")), " "), "")


def tag_set(tags: Column | str = "tags") -> Column:
    """Return the distinct tags, sorted so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(tag_list(tags)))


def has_top_grade() -> Column:
    """Check whether ``grade`` equals ``TOP_GRADE``, using null-safe equality."""
    return F.col("grade").eqNullSafe(TOP_GRADE)
