"""Analytics stage: combine all distributions, the district summary and the clusters into one report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators import analytics
from waypost.operators.clustering import N_CLUSTERS, cluster_districts
from waypost.operators.profiles import Profiles, build_type_profiles
from waypost.plans.outputs import Outputs
from waypost.schemas import PLACES_SCHEMA
from waypost.sources.report import CLUSTERED_DISTRICTS_TYPE
from waypost.sources.store import VersionedTable
from waypost.sources.tables import read_validated
from waypost.workspace import pin

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSummary:
    """Summary metrics for an analytics report."""

    places: int
    districts: int
    top_type: str | None
    cluster_labels: dict[str, str]


def write_analytics_report(
    catalogue_path: str, outputs: Outputs, n_clusters: int = N_CLUSTERS, label: str = ""
) -> ReportSummary:
    """Overwrite the ``analytics`` report and return summary metrics read back from the output."""
    places = read_validated(outputs.spark, catalogue_path, PLACES_SCHEMA)
    outputs.analytics.publish(build_report_entries(places, n_clusters), label)
    summary = _summarise_report(outputs.analytics.read())
    log.info("published %s", summary)
    return summary


def build_report_entries(places: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Build the entries for every section. All but tag frequency reuse one small aggregate of the catalogue."""
    base_counts = pin(analytics.count_graded(places, "district", "place_type", "grade"))
    type_counts = analytics.roll_up_counts(base_counts, "district", "place_type")

    def sum_counts(*columns: str) -> DataFrame:
        return (
            base_counts.groupBy(*columns)
            .sum("n_places")
            .toDF(*("label", "detail")[: len(columns)], "n")
        )

    sections = {
        "n_places": sum_counts().fillna(0),
        "type_distribution": sum_counts("place_type"),
        "district_distribution": sum_counts("district")
        .orderBy(F.desc("n"), "label")
        .limit(analytics.TOP_DISTRICTS),
        "grade_distribution": sum_counts("grade"),
        "grade_by_type": sum_counts("place_type", "grade"),
        "tag_frequency": analytics.tag_frequency(places).selectExpr(
            "tag AS label", "n_uses AS n"
        ),
        "district_summary": analytics.summarise_districts(type_counts).toDF(
            "label", "n", "detail", "grade_a_count"
        ),
        "clusters": _build_cluster_entries(
            build_type_profiles(base_counts, ["district"], weight="n_places"),
            n_clusters,
        ),
    }
    section_dfs = (
        entries.withColumn("section", F.lit(section))
        for section, entries in sections.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs)


def write_district_profile(places: DataFrame, outputs: Outputs) -> Profiles:
    """Overwrite ``district_profile`` with one row per district and one count column per type."""
    profiles = build_type_profiles(places, ["district"])
    wide_df = profiles.wide()
    VersionedTable(
        outputs.spark, outputs.path("district_profile"), wide_df.schema
    ).replace(wide_df)
    return profiles


def _build_cluster_entries(profiles: Profiles, n_clusters: int) -> DataFrame:
    """Build one cluster entry per district.

    Each ``record`` stores its counts twice: as an array, which fits a static schema, and as one field per type.
    """
    profile = F.arrays_zip(
        profiles.type_array().alias("Type"), F.col("counts").alias("count")
    )
    names = CLUSTERED_DISTRICTS_TYPE.elementType.names
    values = [F.col("district"), F.col("cluster_id"), profile, F.col("cluster_label")]
    record = F.struct(
        *(value.alias(name) for name, value in zip(names, values)),
        *profiles.count_columns(names),
    )
    count_fields = (
        F.lit(profiles.count_names(names)).cast("array<string>").alias("field")
    )
    clustered = cluster_districts(profiles, n_clusters).withColumn("record", record)
    entries = clustered.selectExpr(
        "district AS label",
        "cluster_label AS detail",
        "total AS n",
        "cluster_id",
        "record",
        "training_cost",
    )
    return entries.withColumn(
        "type_fields", F.arrays_zip(profiles.type_array().alias("Type"), count_fields)
    )


def _summarise_report(report: DataFrame) -> ReportSummary:
    metrics = report.selectExpr(
        "n_places AS places",
        "size(district_summary) AS districts",
        "get(type_distribution, 0).Type AS top_type",
        "clusters.labels AS cluster_labels",
    )
    return ReportSummary(**metrics.first().asDict())
