"""Data quality checks to run before analytics and model training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.validation import place_problems, with_rating_status
from waypost.plans.outputs import Outputs
from waypost.schemas import DISTRICTS_SCHEMA, PLACES_SCHEMA, RATINGS_SCHEMA
from waypost.sources.screened import ValidationCounts
from waypost.sources.tables import require_columns

log = logging.getLogger(__name__)


def validate_places(places: DataFrame, districts: DataFrame, outputs: Outputs) -> None:
    """Validate places and write all failed checks to ``place_problems``."""
    places = require_columns(places, PLACES_SCHEMA, "places")
    districts = require_columns(districts, DISTRICTS_SCHEMA, "districts")
    outputs.place_problems.replace(place_problems(places, districts))


def validate_ratings(
    ratings: DataFrame, travellers: DataFrame, places: DataFrame, outputs: Outputs
) -> ValidationCounts:
    """Write valid ratings to ``screened_ratings`` and quarantine invalid ones with their status."""
    ratings_with_status = with_rating_status(
        require_columns(ratings, RATINGS_SCHEMA, "ratings"), travellers, places
    )
    counts = outputs.screened_ratings.screen(
        ratings_with_status, F.col("status") == "ok"
    )
    log.info(
        "accepted %d ratings and quarantined %d", counts.accepted, counts.quarantined
    )
    return counts
