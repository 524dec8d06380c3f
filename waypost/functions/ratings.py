"""Validation, late-arrival and traveller affinity rules shared by all rating jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.listings import has_top_grade

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0
LATE_AFTER_HOURS = 168


def has_ids() -> Column:
    """Check that ``user_id`` and ``place_id`` are both non-null."""
    return F.expr("user_id IS NOT NULL AND place_id IS NOT NULL")


def is_rating_in_range() -> Column:
    """Check that ``rating`` is in range. NaN fails because it sorts above every number."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """Check that a rating has both ids and an in-range value."""
    return has_ids() & is_rating_in_range()


def is_like() -> Column:
    """Check whether a rating is valid and at least ``LIKE_THRESHOLD``."""
    return has_ids() & F.col("rating").between(LIKE_THRESHOLD, MAX_RATING)


def is_late() -> Column:
    """Check whether a rating arrived more than ``LATE_AFTER_HOURS`` hours after its own event time."""
    return F.expr(f"received_at > rated_at + INTERVAL {LATE_AFTER_HOURS} HOURS")


def truncate_to_day(time_col: str) -> Column:
    """Return the date of a timezone-naive timestamp, regardless of the session time zone."""
    return F.col(time_col).cast("date")


def truncate_to_week(time_col: str) -> Column:
    """Return the Monday on or before a timezone-naive timestamp or date."""
    return F.trunc(truncate_to_day(time_col), "week")


def round_to_half_step(value: Column) -> Column:
    """Round to the nearest 0.5 and clamp to the rating range."""
    return F.greatest(
        F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), F.rint(value * 2) / 2)
    )


def preferred_type_list() -> Column:
    """Split the pipe-delimited ``preferred_types`` without trimming. Null gives an empty array."""
    return F.coalesce(F.split("preferred_types", r"\|"), F.array())


def is_preferred_type() -> Column:
    """Check whether ``place_type`` is one of the traveller's preferred types. Nulls never match."""
    return F.coalesce(
        F.array_contains(preferred_type_list(), F.col("place_type")), F.lit(False)
    )


def is_home_district() -> Column:
    """Check whether ``district`` is the traveller's ``home_district``. Nulls never match."""
    return F.expr("coalesce(district = home_district, false)")


@dataclass(frozen=True)
class AffinityWeights:
    """Weights for the components of traveller-place affinity. Bonuses must be non-negative."""

    base: int = 1
    preferred_type: int = 3
    home_district: int = 2
    top_grade: int = 1

    @property
    def highest(self) -> int:
        return self.base + self.preferred_type + self.home_district + self.top_grade

    def grade_bonus(self) -> Column:
        """Return the top-grade bonus, which is the same for every traveller."""
        return has_top_grade().cast("int") * self.top_grade

    def weight(self) -> Column:
        """Return the affinity weight for a row with both traveller and place columns."""
        type_bonus = is_preferred_type().cast("int") * self.preferred_type
        district_bonus = is_home_district().cast("int") * self.home_district
        return type_bonus + district_bonus + self.grade_bonus() + self.base


DEFAULT_AFFINITY_WEIGHTS = AffinityWeights()
