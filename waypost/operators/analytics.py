"""Aggregate statistics for the catalogue.

Every metric starts from a count that Spark partially aggregates before the shuffle, so skew (such as
one district with a third of the places) adds no cost. Ties always go to the smaller value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.listings import UNKNOWN, has_top_grade, tag_list, tag_set
from waypost.operators.ranking import (
    most_frequent,
    number_rows,
    number_rows_per_group,
    top_per_group,
    top_rows,
)

TOP_DISTRICTS = 15
TOP_TAGS = 15
TOP_TAGS_PER_DISTRICT = 8
CHART_LENGTHS = {"types": 6, "tags": 8, "districts": 15}
AREA_LEVELS = ("province", "district", "division")


def rank_by_count(
    counts: DataFrame, value_col: str, count_col: str, top_n: int | None = None
) -> DataFrame:
    """Add ``rank`` by descending count, optionally keeping only the first ``top_n`` rows."""
    order_by = [F.desc(count_col), value_col]
    if top_n is not None:
        return top_rows(counts, order_by, top_n)
    return number_rows(counts, order_by, "rank").rows.withColumn(
        "rank", F.col("rank").cast("int")
    )


def count_places(places: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_places`` grouped by ``group_cols``, including groups with null keys."""
    return places.groupBy(*group_cols).agg(F.count("*").alias("n_places"))


def count_graded(places: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_places`` and ``grade_a_count`` grouped by ``group_cols``."""
    return places.groupBy(*group_cols).agg(
        F.count("*").alias("n_places"),
        F.count_if(has_top_grade()).alias("grade_a_count"),
    )


def roll_up_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up the result of ``count_graded`` to ``group_cols``."""
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_places", "grade_a_count"))
    )


def distribution(places: DataFrame, column: str, top_n: int | None = None) -> DataFrame:
    """Count places per value of ``column``, ranked by descending count."""
    return rank_by_count(count_places(places, column), column, "n_places", top_n)


def grade_by_type(places: DataFrame) -> DataFrame:
    """Count places per type and grade, ranked within each type. Window partitions have only one row per grade."""
    type_window = Window.partitionBy("place_type").orderBy(F.desc("n_places"), "grade")
    return count_places(places, "place_type", "grade").withColumn(
        "rank", F.row_number().over(type_window)
    )


def tag_frequency(places: DataFrame, top_n: int | None = TOP_TAGS) -> DataFrame:
    """Rank tags by frequency, counting every occurrence, including duplicates within a place."""
    tag_counts = (
        places.select(F.explode(tag_list()).alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("n_uses"))
    )
    return rank_by_count(tag_counts, "tag", "n_uses", top_n)


def summarise_districts(type_counts: DataFrame) -> DataFrame:
    """Compute each district's total, dominant type and grade-A count from counts per district and type."""
    return type_counts.groupBy("district").agg(
        F.sum("n_places").alias("total"),
        most_frequent("place_type", "n_places").alias("dominant_type"),
        F.sum("grade_a_count").alias("grade_a_count"),
    )


def district_summary(places: DataFrame) -> DataFrame:
    """Summarise districts and rank them by descending place count, in a single scan with no join."""
    return rank_by_count(
        summarise_districts(count_graded(places, "district", "place_type")),
        "district",
        "total",
    )


def distinct_values(places: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each field, with their ``position`` in sorted order."""
    values = places.unpivot([], list(fields), "field", "value").dropna().distinct()
    return number_rows_per_group(values, ["field"], ["value"], "position")


def dashboard_kpis(places: DataFrame) -> DataFrame:
    """Compute one row of dashboard KPIs in a single scan."""
    counts = count_places(
        places.unpivot([], ["district", "place_type"], "field", "value"),
        "field",
        "value",
    )
    return counts.selectExpr(
        "sum(n_places) FILTER (WHERE field = 'district') AS n_places",
        "count_if(field = 'district') AS n_districts",
        "min(struct(-n_places AS fewest, value)) FILTER (WHERE field = 'place_type') AS top",
    ).selectExpr(
        "coalesce(n_places, 0) AS n_places",
        "n_districts",
        "top.value AS top_type",
        "coalesce(-top.fewest, 0) AS top_type_places",
    )


def chart_series(places: DataFrame) -> DataFrame:
    """Compute the data points for the three dashboard charts in a single scan."""

    def build_point(chart: str, label: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"),
            label.alias("label"),
            F.lit(CHART_LENGTHS[chart]).alias("length"),
        )

    points = F.concat(
        F.array(
            build_point("types", F.col("place_type")),
            build_point("districts", F.col("district")),
        ),
        F.transform(tag_list(), lambda tag: build_point("tags", tag)),
    )
    counts = (
        places.select(F.inline(points))
        .groupBy("chart", "label", "length")
        .agg(F.count("*").alias("n"))
    )
    ranked = top_per_group(
        counts, ["chart"], [F.desc("n"), "label"], max(CHART_LENGTHS.values())
    )
    return ranked.filter("rank <= length").select("chart", "rank", "label", "n")


def area_rollup(places: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute counts and the grade-A share per division, district and province, plus a grand total.

    Places are pre-aggregated by division, so the join and the rollup process only those counts.
    """
    division_counts = count_graded(places, "district", "division").join(
        districts, "district", "left"
    )
    depth = sum(1 - F.grouping(level) for level in AREA_LEVELS)
    totals = (
        division_counts.fillna({"province": UNKNOWN})
        .rollup(*AREA_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("n_places").alias("n_places"),
            F.sum("grade_a_count").alias("grade_a_count"),
        )
    )
    return totals.select(
        F.lit(["all", *AREA_LEVELS])[F.col("depth")].alias("level"),
        *AREA_LEVELS,
        "n_places",
        "grade_a_count",
        F.expr("grade_a_count / n_places AS grade_a_share"),
    )


def district_top_tags(places: DataFrame, k: int = TOP_TAGS_PER_DISTRICT) -> DataFrame:
    """Return each district's top ``k`` tags, with their share of its places and their lift over the whole catalogue."""
    district_tag_counts = count_places(
        places.select("district", F.explode(tag_set()).alias("tag")), "district", "tag"
    )
    tag_totals = district_tag_counts.groupBy("tag").agg(
        F.sum("n_places").alias("with_tag")
    )
    district_totals = places.groupBy("district").agg(F.count("*").alias("in_district"))
    share = F.col("n_places") / F.col("in_district")
    overall_share = F.col("with_tag") / places.agg(F.count("*")).scalar()
    return (
        top_per_group(district_tag_counts, ["district"], [F.desc("n_places"), "tag"], k)
        .join(district_totals, "district")
        .join(tag_totals, "tag")
        .select(
            "district",
            "rank",
            "tag",
            "n_places",
            share.alias("share"),
            (share / overall_share).alias("lift"),
        )
    )
