"""The published analytics report: a single JSON document containing all sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TEXT_MAP,
    struct_of,
    array_of_structs,
)
from waypost.sources.store import JSON, VersionedTable

# For each array section, maps entry columns to the field names that dashboards expect.
SECTION_FIELD_NAMES = {
    "type_distribution": {"label": "Type", "n": "count"},
    "district_distribution": {"label": "District", "n": "count"},
    "grade_distribution": {"label": "Grade", "n": "count"},
    "grade_by_type": {"label": "Type", "detail": "Grade", "n": "count"},
    "tag_frequency": {"label": "tag", "n": "count"},
    "district_summary": {
        "label": "District",
        "n": "total",
        "detail": "dominant_type",
        "grade_a_count": "grade_a_count",
    },
}
ENTRY_COLUMN_TYPES = {"label": TEXT, "detail": TEXT, "n": LONG, "grade_a_count": LONG}

CLUSTERED_DISTRICTS_TYPE = array_of_structs(
    District=TEXT,
    prediction=INT,
    profile=array_of_structs(Type=TEXT, count=LONG),
    cluster_label=TEXT,
)
# Maps each type to its count field in a district record: the type name, unless that is null or already in use.
TYPE_FIELD_MAPPING_TYPE = array_of_structs(Type=TEXT, field=TEXT)
DOCUMENT_SCHEMA = struct_of(
    n_places=LONG,
    **{
        section: array_of_structs(
            **{
                name: ENTRY_COLUMN_TYPES[column]
                for column, name in field_mapping.items()
            }
        )
        for section, field_mapping in SECTION_FIELD_NAMES.items()
    },
    clusters=struct_of(
        labels=TEXT_MAP,
        training_cost=DOUBLE,
        districts=CLUSTERED_DISTRICTS_TYPE,
        type_fields=TYPE_FIELD_MAPPING_TYPE,
    ),
)


class ReportStore(VersionedTable):
    """Versioned storage for the analytics document, which is built and written on the executors.

    It holds only aggregates, so its size scales with the number of districts, types and grades, not places.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DOCUMENT_SCHEMA, JSON)

    def publish(self, entries_df: DataFrame, label: str = "") -> None:
        """Replace the published document with ``build_analytics_document(entries_df)``."""
        self.replace(build_analytics_document(entries_df), label)

    def entries(self) -> DataFrame:
        """Flatten the document's counts into rows with ``section`` and the ``ENTRY_COLUMN_TYPES`` columns."""
        section_arrays = [
            F.array(_build_flat_entry("n_places", {"n": F.col("n_places")})),
            *map(_flatten_section, SECTION_FIELD_NAMES),
        ]
        return (
            self.read().select(F.inline(F.concat(*section_arrays))).dropna(subset="n")
        )


def build_analytics_document(entries_df: DataFrame) -> DataFrame:
    """Aggregate report entries into a single-row document.

    ``entries_df`` must have ``section`` and the ``ENTRY_COLUMN_TYPES`` columns. Rows in the 'clusters'
    section also provide ``cluster_id``, ``training_cost``, ``type_fields`` and the ``record`` to publish.
    """
    labels_sql = "collect_set(struct(string(cluster_id), detail)) FILTER (WHERE section = 'clusters')"
    return entries_df.agg(
        F.expr("max(n) FILTER (WHERE section = 'n_places') AS n_places"),
        *(
            _collect_section(section, _build_output_struct(field_mapping)).alias(
                section
            )
            for section, field_mapping in SECTION_FIELD_NAMES.items()
        ),
        F.struct(
            F.expr(f"map_from_entries(sort_array({labels_sql})) AS labels"),
            F.max("training_cost").alias("training_cost"),
            _collect_section("clusters", F.col("record")).alias("districts"),
            F.coalesce(F.first("type_fields", ignorenulls=True), F.array()).alias(
                "type_fields"
            ),
        ).alias("clusters"),
    )


def _build_output_struct(field_mapping: dict[str, str]) -> Column:
    return F.struct(
        *(F.col(column).alias(name) for column, name in field_mapping.items())
    )


def _collect_section(section: str, entry: Column) -> Column:
    """Collect a section's entries into an array by descending count (within each type for 'grade_by_type')."""
    sort_keys = [(-F.col("n")).alias("falling"), "label", "detail"]
    leading_sort_keys = (
        [F.col("label").alias("type")] if section == "grade_by_type" else []
    )
    sortable_entry = F.when(
        F.col("section") == section,
        F.struct(*leading_sort_keys, *sort_keys, entry.alias("entry")),
    )
    return F.sort_array(F.collect_list(sortable_entry))["entry"]


def _flatten_section(section: str) -> Column:
    fields = SECTION_FIELD_NAMES[section].items()
    return F.transform(
        section,
        lambda entry: _build_flat_entry(
            section, {column: entry[name] for column, name in fields}
        ),
    )


def _build_flat_entry(section: str, values: dict[str, Column]) -> Column:
    columns = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in ENTRY_COLUMN_TYPES.items()
    )
    return F.struct(F.lit(section).alias("section"), *columns)
