"""Published recommendations: one JSON record per user, containing their ranked list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from waypost.operators.ranking import collect_in_rank_order
from waypost.schemas import DOUBLE, INT, LONG, TEXT, struct_of, array_of_structs
from waypost.sources.store import JSON, VersionedTable
from waypost.workspace import get_shuffle_partitions

# Maps internal place attribute columns to the field names that dashboards expect.
OUTPUT_COLUMN_NAMES = {
    "place_name": "Name",
    "place_type": "Type",
    "city": "City",
    "district": "District",
    "tags": "Tags",
}

RECOMMENDATIONS_TYPE = array_of_structs(
    place_id=LONG,
    **dict.fromkeys(OUTPUT_COLUMN_NAMES.values(), TEXT),
    pred_rating=DOUBLE,
)
USER_LISTS_SCHEMA = struct_of(user_id=LONG, recommendations=RECOMMENDATIONS_TYPE)
BUCKETED_LISTS_SCHEMA = struct_of(
    user_id=LONG, recommendations=RECOMMENDATIONS_TYPE, buckets=INT, bucket=INT
)


class UnknownUser(LookupError):
    """Raised when the published recommendations do not include the requested user."""


class RecommendationStore(VersionedTable):
    """Recommendation lists partitioned by a hash of ``user_id``, so a lookup reads a single partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BUCKETED_LISTS_SCHEMA, JSON)

    def publish(self, entries_df: DataFrame, label: str = "") -> int:
        """Replace the published lists and return the user count. Missing place attributes are null.

        The buckets match the shuffle partitions from grouping by user, so they need no extra shuffle.
        """
        lists_df = build_user_lists(entries_df).withColumn(
            "buckets", F.lit(get_shuffle_partitions(self.spark))
        )
        lists_df = lists_df.withColumn("bucket", _compute_bucket(F.col("user_id")))
        observation = Observation()
        self.replace(
            lists_df.observe(observation, F.count("*").alias("users")),
            label,
            partition_by=["buckets", "bucket"],
        )
        return observation.get["users"]

    def entries(self) -> DataFrame:
        """Return one row per published recommendation, using internal column names."""
        return flatten_lists(self.read())

    def lookup(self, user_id: int) -> list[Row]:
        """Return the recommendations for one user.

        Raises ``MissingTable`` if nothing is published, or ``UnknownUser`` if the user has no list.
        """
        user_id_col = F.lit(user_id).cast("bigint")
        row = (
            self.read()
            .filter(
                (F.col("bucket") == _compute_bucket(user_id_col))
                & (F.col("user_id") == user_id_col)
            )
            .first()
        )
        if row is None:
            raise UnknownUser(f"user {user_id} has no recommendations")
        return row.recommendations

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Look up each requested ``user_id`` and return a ``found`` flag with a summary of its list."""
        return (
            requests_df.select("user_id")
            .join(self.read(), "user_id", "left")
            .selectExpr(
                "user_id",
                "recommendations.place_id AS ids",
                "recommendations.pred_rating AS scores",
            )
            .selectExpr(
                "user_id",
                "ids IS NOT NULL AS found",
                "coalesce(array_size(ids), 0) AS n_entries",
                "array_join(cast(ids AS array<string>), ',') AS place_ids",
                "scores[0] AS top_score",
            )
        )


def build_user_lists(entries_df: DataFrame) -> DataFrame:
    """Group ranked entries into ``USER_LISTS_SCHEMA`` rows. Missing place attributes are null."""
    attribute_cols = (
        (
            F.col(internal_name)
            if internal_name in entries_df.columns
            else F.lit(None).cast(TEXT)
        ).alias(output_name)
        for internal_name, output_name in OUTPUT_COLUMN_NAMES.items()
    )
    entry = F.struct("place_id", *attribute_cols, "pred_rating")
    return entries_df.groupBy("user_id").agg(
        collect_in_rank_order(entry).alias("recommendations")
    )


def flatten_lists(lists_df: DataFrame) -> DataFrame:
    """Explode ``USER_LISTS_SCHEMA`` rows into ranked entries, using internal column names."""
    return (
        lists_df.selectExpr(
            "user_id", "posexplode(recommendations) AS (position, entry)"
        )
        .selectExpr("user_id", "position + 1 AS rank", "entry.*")
        .withColumnsRenamed(
            {
                output_name: internal_name
                for internal_name, output_name in OUTPUT_COLUMN_NAMES.items()
            }
        )
    )


def _compute_bucket(user_id: Column) -> Column:
    return F.pmod(F.hash(user_id), F.col("buckets"))
