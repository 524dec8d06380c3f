"""Recommendation stage: train a model on ratings and publish each user's recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from waypost.operators.factor_search import DEFAULT_TOP_K
from waypost.operators.factorisation import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    RatingModel,
    train,
    training_set,
)
from waypost.operators.recommending import recommend, recommend_unseen
from waypost.operators.serving import select_top_candidates, with_details_by_user
from waypost.operators.shortlist import find_approx_top_places
from waypost.plans.outputs import Outputs
from waypost.schemas import PLACES_SCHEMA, RATING_VALUES_SCHEMA
from waypost.scratch import Scratch
from waypost.sources.store import VersionedTable
from waypost.sources.tables import InputError, read_validated

log = logging.getLogger(__name__)


def recommend_places(
    ratings_path: str,
    catalogue_path: str,
    outputs: Outputs,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    k: int = DEFAULT_TOP_K,
    unseen_only: bool = False,
    approximate: bool = False,
    label: str = "",
) -> int:
    """Overwrite ``model`` and ``recommendations``, and return the number of users with recommendations.

    ``unseen_only`` excludes places a user has already rated. ``approximate`` searches only a shortlist.
    The two are mutually exclusive because a user may have rated every place on the shortlist.
    """
    if unseen_only and approximate:
        raise InputError("approximate lists cannot leave out rated places")
    ratings = read_validated(outputs.spark, ratings_path, RATING_VALUES_SCHEMA)
    places = read_validated(outputs.spark, catalogue_path, PLACES_SCHEMA)
    model = train(ratings, settings)
    outputs.model.save(model, label)
    if unseen_only:
        recommendations = recommend_unseen(model, ratings, k)
    elif approximate:
        recommendations = find_approx_top_places(
            model.side("user"), model.side("place"), k
        )
    else:
        recommendations = recommend(model, k)
    return _publish(recommendations, places, outputs, label)


def publish_candidates(
    candidates: DataFrame, places: DataFrame, outputs: Outputs, k: int = DEFAULT_TOP_K
) -> int:
    """Overwrite ``recommendations`` with an external ranker's top ``k`` candidates per user; return the user count."""
    return _publish(select_top_candidates(candidates, k), places, outputs)


def train_and_save(
    ratings: DataFrame,
    outputs: Outputs,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> RatingModel:
    """Train and overwrite ``model``, then return it reloaded from storage, as downstream jobs will read it."""
    with training_set(ratings) as training_data:
        outputs.model.save(RatingModel(training_data.factors(settings), settings))
    return outputs.model.load()


def write_approximate_lists(
    ratings: DataFrame,
    outputs: Outputs,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> VersionedTable:
    """Train and overwrite ``model``, then rebuild ``approximate_lists`` from the saved factors."""
    model = train_and_save(ratings, outputs, settings)
    recommendations = find_approx_top_places(model.side("user"), model.side("place"))
    table = VersionedTable(
        outputs.spark, outputs.path("approximate_lists"), recommendations.schema
    )
    table.replace(recommendations)
    return table


def _publish(
    recommendations: DataFrame, places: DataFrame, outputs: Outputs, label: str = ""
) -> int:
    with Scratch(outputs.spark) as scratch:
        n_users = outputs.recommendations.publish(
            with_details_by_user(recommendations, places, scratch), label
        )
    log.info("published recommendations for %d users", n_users)
    return n_users
