"""Catalogue version history, for analyses such as whether ratings rose after an inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waypost.operators.history import place_history
from waypost.plans.outputs import Outputs


def write_place_history(
    places: DataFrame, updates: DataFrame, ratings: DataFrame, outputs: Outputs
) -> None:
    """Overwrite ``place_history``, given the full change feed and the catalogue snapshot that precedes it.

    A late-arriving update can split any earlier version, so the history is always fully rebuilt.
    """
    outputs.place_history.replace(place_history(places, updates, ratings))
