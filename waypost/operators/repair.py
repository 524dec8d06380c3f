"""Suggested corrections that help editors fix validation failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import UNKNOWN
from waypost.operators.joins import join_skew_aware
from waypost.operators.ranking import most_frequent, top_per_group
from waypost.workspace import pin

# Finer-grained location columns. Each of these areas usually lies within a single district.
LOCATION_COLUMNS = ("city", "division", "local_authority")


def suggest_districts(places: DataFrame, districts: DataFrame) -> DataFrame:
    """Return a ``suggested_district`` for every place whose district is not on the official list.

    Each city, division and local authority maps to the most frequent district among its places with an
    official district; ``n_witnesses`` counts those places and ``agreement`` is that district's share of them.
    The suggestion comes from the place's area with the highest ``agreement``, whose column is named
    in ``clue``. These columns are null if none of the three areas has a place with an official district.
    """
    official_districts = districts.selectExpr("district", "true AS is_listed")
    flagged_places = join_skew_aware(
        places.select("place_id", "district", *LOCATION_COLUMNS),
        official_districts,
        "district",
        "left",
        source=places,
    )
    areas = flagged_places.unpivot(
        ["place_id", "district", "is_listed"], list(LOCATION_COLUMNS), "clue", "area"
    )
    valid_areas = areas.filter(F.col("is_listed") & ~F.col("area").isin("", UNKNOWN))
    district_counts = valid_areas.groupBy("clue", "area", "district").agg(
        F.count("*").alias("n")
    )
    district_by_area = district_counts.groupBy("clue", "area").agg(
        most_frequent("district", "n").alias("suggested_district"),
        F.sum("n").alias("n_witnesses"),
        (F.max("n") / F.sum("n")).alias("agreement"),
    )
    candidates = join_skew_aware(
        areas.filter("is_listed IS NULL"),
        pin(district_by_area),
        ["clue", "area"],
        "left",
    )
    suggestions = top_per_group(
        candidates,
        ["place_id"],
        [F.desc("agreement"), F.desc("n_witnesses"), "clue"],
        1,
    )
    suggestion_source = F.when(F.col("n_witnesses") > 0, F.col("clue")).alias("clue")
    return suggestions.select(
        "place_id",
        "district",
        "suggested_district",
        suggestion_source,
        "n_witnesses",
        "agreement",
    )
