"""Preparation stage: build the catalogue from the registry's CSV exports and generate synthetic users and ratings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from waypost.operators.cleaning import build_catalogue
from waypost.operators.sampling import (
    DEFAULT_SAMPLING_SETTINGS,
    Sampling,
    dense_choices,
    sample_ratings,
    sample_users,
)
from waypost.plans.ingest import ingest_place_files
from waypost.plans.outputs import Outputs
from waypost.sources.exports import PLACE_HEADER
from waypost.sources.tables import InputError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationCounts:
    """Counts of records read, quarantined and written by the preparation stage."""

    raw_records: int
    malformed_records: int
    places: int
    users: int
    ratings: int


def prepare_data(
    source: str,
    outputs: Outputs,
    sampling: Sampling = DEFAULT_SAMPLING_SETTINGS,
    label: str = "",
) -> PreparationCounts:
    """Overwrite ``listings``, ``places``, ``users`` and ``ratings``, deriving each from the previous table.

    If every record is malformed, the batch is quarantined and an ``InputError`` is raised, leaving the
    existing catalogue unchanged.
    """
    ingest_counts = ingest_place_files(source, outputs, label)
    if ingest_counts.quarantined and not ingest_counts.accepted:
        raise InputError(
            f"none of the {ingest_counts.quarantined} records in {source} has the columns {PLACE_HEADER}"
        )
    catalogue, n_places = build_catalogue(outputs.listings.accepted())
    outputs.places.replace(catalogue, label)

    places = outputs.places.read()
    n_users = sampling.n_users(n_places)
    outputs.users.replace(sample_users(places, n_users, sampling.seed), label)
    users = dense_choices(outputs.users.read(), "user_id", n_users)
    outputs.ratings.replace(
        sample_ratings(users, dense_choices(places, "place_id", n_places), sampling),
        label,
    )

    counts = PreparationCounts(
        ingest_counts.accepted,
        ingest_counts.quarantined,
        n_places,
        n_users,
        sampling.n_ratings(n_places),
    )
    log.info("prepared %s", counts)
    return counts
