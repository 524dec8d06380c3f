"""Data quality checks for rows that would distort the analytics or the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import GRADES, UNKNOWN
from waypost.functions.ratings import truncate_to_day, has_ids, is_rating_in_range
from waypost.operators.joins import join_skew_aware
from waypost.schemas import LISTING_KEY
from waypost.workspace import pin

REQUIRED_FIELDS = {
    "missing_name": "place_name",
    "missing_type": "place_type",
    "missing_address": "address",
}


def place_problems(places: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per ``place_id`` and ``problem``. Valid places produce no rows."""
    checks = {
        problem: F.expr(f"{field} IS NULL OR trim({field}) = ''")
        for problem, field in REQUIRED_FIELDS.items()
    }
    checks["bad_grade"] = ~F.col("grade").isin(*GRADES)
    checks["bad_district"] = F.col("is_listed").isNull() & (
        F.col("district") != UNKNOWN
    )
    failed_checks = F.array(
        *(F.when(check, problem) for problem, check in checks.items())
    )
    district_lookup = districts.selectExpr("district", "true AS is_listed")
    field_problems = (
        join_skew_aware(places, district_lookup, "district", "left", source=places)
        .select("place_id", F.explode(failed_checks).alias("problem"))
        .dropna(subset="problem")
    )
    listings = places.select("place_id", *LISTING_KEY)
    duplicate_keys = pin(
        listings.groupBy(*LISTING_KEY).count().filter("count > 1").drop("count")
    )
    duplicates = join_skew_aware(
        listings,
        duplicate_keys,
        LISTING_KEY,
        "left_semi",
        source=listings,
        null_safe=True,
    )
    return field_problems.unionByName(
        duplicates.selectExpr("place_id", "'repeated_listing' AS problem")
    )


def with_rating_status(
    ratings: DataFrame, travellers: DataFrame, places: DataFrame
) -> DataFrame:
    """Add ``status``: the first check that a rating fails, or 'ok'."""
    status = (
        F.when(~has_ids(), "missing_id")
        .when(~is_rating_in_range().eqNullSafe(True), "bad_rating")
        .when(F.col("known_user").isNull(), "unknown_user")
        .when(F.col("known_place").isNull(), "unknown_place")
        .otherwise("ok")
    )
    joined = ratings
    for entity, table in (("user", travellers), ("place", places)):
        known_ids = table.select(f"{entity}_id", F.lit(True).alias(f"known_{entity}"))
        joined = join_skew_aware(
            joined, known_ids, f"{entity}_id", "left", source=ratings
        )
    return joined.select(*ratings.columns, status.alias("status"))


def count_daily_statuses(validated: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per received date and status."""
    return validated.groupBy(
        truncate_to_day("received_at").alias("received_on"), "status"
    ).agg(F.count("*").alias("n_ratings"))
