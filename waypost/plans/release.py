"""Dashboard releases: publish the analytics and recommendation lists for one catalogue together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.clustering import N_CLUSTERS
from waypost.operators.factor_search import DEFAULT_TOP_K
from waypost.operators.joins import join_null_safe
from waypost.operators.serving import select_top_candidates, with_details
from waypost.plans.outputs import Outputs
from waypost.plans.report import build_report_entries
from waypost.sources.lists import flatten_lists, build_user_lists
from waypost.sources.report import build_analytics_document
from waypost.workspace import run_concurrently


def publish_release(
    places: DataFrame,
    candidates: DataFrame,
    outputs: Outputs,
    n_clusters: int = N_CLUSTERS,
    k: int = DEFAULT_TOP_K,
) -> None:
    """Publish catalogue analytics and each user's top ``k`` candidates, with place details, to the dashboard paths."""
    document, user_lists = run_concurrently(
        outputs.spark,
        lambda: build_analytics_document(build_report_entries(places, n_clusters)),
        lambda: build_user_lists(
            with_details(select_top_candidates(candidates, k), places)
        ),
    )
    outputs.dashboard.publish(document, user_lists)


def count_released_records(outputs: Outputs) -> DataFrame:
    """Count the published places and recommendation entries per district and type, as external readers see them."""
    join_keys = ["district", "place_type"]
    entry_counts = (
        flatten_lists(outputs.dashboard.lists())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_entries"))
    )
    return join_null_safe(
        outputs.dashboard.type_counts(), entry_counts, join_keys, "left"
    ).fillna({"n_entries": 0})
