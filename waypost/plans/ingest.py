"""Ingest CSV exports into tables and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from waypost.plans.outputs import Outputs
from waypost.sources import exports
from waypost.sources.screened import ValidationCounts

log = logging.getLogger(__name__)


def ingest_place_files(
    source: str, outputs: Outputs, label: str = ""
) -> ValidationCounts:
    """Write well-formed records from the registry exports to ``listings`` and quarantine malformed ones."""
    files = exports.read_export_files(outputs.spark, source, exports.PLACE_HEADER)
    listings = exports.parse_listings(exports.split_records(files))
    counts = outputs.listings.screen(
        listings, F.col("malformed_record").isNull(), label
    )
    log.info(
        "read %d good and %d malformed records from %s",
        counts.accepted,
        counts.quarantined,
        source,
    )
    return counts


def ingest_rating_files(source: str, outputs: Outputs) -> ValidationCounts:
    """Write valid rating lines to ``ingested_ratings`` and quarantine invalid ones with their raw text."""
    files = exports.read_export_files(outputs.spark, source, exports.RATING_HEADER)
    ratings = exports.parse_ratings(exports.split_lines(files))
    counts = outputs.ingested_ratings.screen(ratings, F.col("status") == "ok")
    log.info(
        "accepted %d rating lines from %s and quarantined %d",
        counts.accepted,
        source,
        counts.quarantined,
    )
    return counts
