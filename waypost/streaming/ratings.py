"""Streaming jobs for ratings.

Lateness is determined from each rating's event and arrival times, never from a watermark. A
watermark would make the result depend on file arrival order, and a single future-dated rating would
cause all subsequent ratings to be dropped. Jobs that would need one to bound their state instead
store it in tables partitioned by week, and read only the partitions that a micro-batch affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from waypost.functions.listings import UNKNOWN
from waypost.functions.ratings import (
    truncate_to_day,
    is_late,
    is_valid,
    truncate_to_week,
)
from waypost.operators.joins import prefilter_by_keys
from waypost.operators.ranking import top_per_group
from waypost.schemas import (
    DATE,
    DATED_RATINGS_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    RATINGS_SCHEMA,
    TEXT,
    TIME,
    struct_of,
)
from waypost.sources.daily import DailyTable
from waypost.sources.store import KeyedTable, VersionedTable
from waypost.streaming.job import StreamJob, build_batch_writer, build_upsert_writer
from waypost.workspace import cached, checkpoint_with_metrics, get_shuffle_partitions

REJECTED_RATINGS_SCHEMA = StructType([*RATINGS_SCHEMA, *struct_of(reason=TEXT)])
DAILY_DISTRICT_STATS_SCHEMA = struct_of(
    rated_on=DATE, district=TEXT, n_ratings=LONG, rating_sum=DOUBLE, n_late=LONG
)
PLACE_STATS_SCHEMA = struct_of(
    place_id=LONG, n_ratings=LONG, mean_rating=DOUBLE, last_rated_at=TIME
)
DAILY_PLACE_COUNTS_SCHEMA = struct_of(place_id=LONG, rated_on=DATE, n_ratings=LONG)
TRENDING_PLACES_SCHEMA = struct_of(
    window_start=DATE, rank=INT, place_id=LONG, n_ratings=LONG
)

WINDOW_DAYS = 7
TOP_N_PLACES = 10


class DistinctRatings(StreamJob):
    """Store each valid, on-time rating exactly once, even if it is delivered multiple times."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ratings = DailyTable(
            spark, f"{self.folder}/ratings", DATED_RATINGS_SCHEMA, "week"
        )
        self.quarantine = VersionedTable(
            spark, f"{self.folder}/quarantine", REJECTED_RATINGS_SCHEMA
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejection_reason = (
            F.when(~is_valid().eqNullSafe(True), "invalid")
            .when(F.col("rated_at").isNull(), "undated")
            .when(is_late(), "too_late")
        )
        return {
            "ratings": build_batch_writer(
                stream_df.withColumn("reason", rejection_reason), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.ratings.read().select(*DATED_RATINGS_SCHEMA.names)

    def _store(self, classified_df: DataFrame, label: str) -> None:
        with cached(classified_df):
            self.quarantine.append(classified_df.filter("reason IS NOT NULL"), label)
            accepted_df = classified_df.filter("reason IS NULL").select(
                *DATED_RATINGS_SCHEMA.names
            )
            distinct_df = accepted_df.distinct().withColumn(
                "week", truncate_to_week("rated_at")
            )
            incoming_df, metrics = checkpoint_with_metrics(
                distinct_df, size=F.count("*"), weeks=F.collect_set("week")
            )
        stored_df = prefilter_by_keys(
            self.ratings.read(metrics["weeks"]),
            incoming_df,
            metrics["size"],
            DATED_RATINGS_SCHEMA.names,
        )
        self.ratings.append(
            incoming_df.join(stored_df, DATED_RATINGS_SCHEMA.names, "left_anti"), label
        )


class DailyDistrictRatings(StreamJob):
    """Maintain the count and mean of on-time ratings, and the count of late ones, per day and district.

    Each micro-batch reads and rewrites only the days for which it contains ratings.
    """

    def __init__(self, spark: SparkSession, output_dir: str, places: DataFrame):
        super().__init__(spark, output_dir)
        self.districts = places.select("place_id", "district")
        self.figures = KeyedTable(
            spark,
            f"{self.folder}/daily_figures",
            DAILY_DISTRICT_STATS_SCHEMA,
            ["rated_on", "district"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream_df.filter(is_valid()).dropna(subset="rated_at")
        on_time_rating = F.when(~is_late(), F.col("rating")).alias("rating")
        ratings_df = valid_df.select(
            "place_id", truncate_to_day("rated_at").alias("rated_on"), on_time_rating
        )
        return {"figures": build_batch_writer(ratings_df, self._store)}

    def result(self) -> DataFrame:
        return self.figures.read_or_empty().selectExpr(
            "rated_on",
            "district",
            "n_ratings",
            "try_divide(rating_sum, n_ratings) AS mean_rating",
            "n_late",
        )

    def _store(self, ratings_df: DataFrame, label: str) -> None:
        if self.figures.has(label):
            return
        # Pre-aggregate to one row per place and day to avoid skew: a stream-static join would send
        # all ratings for a hot key to one task.
        place_totals_df = ratings_df.groupBy("place_id", "rated_on").agg(
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(F.col("rating").isNull()).alias("n_late"),
        )
        enriched_df = place_totals_df.join(self.districts, "place_id", "left").fillna(
            {"district": UNKNOWN}
        )
        incoming_df, metrics = checkpoint_with_metrics(
            self._summed(enriched_df), days=F.collect_set("rated_on")
        )
        stored_df = self.figures.read_or_empty().filter(
            F.col("rated_on").isin(metrics["days"])
        )
        self.figures.upsert(self._summed(stored_df.unionByName(incoming_df)), label)

    def _summed(self, stats_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_ratings", "rating_sum", "n_late")
        )
        return stats_df.groupBy(*self.figures.key).agg(*sum_exprs)


class PlaceRatingStats(StreamJob):
    """Maintain each place's rating count, mean and latest rating time. Only changed places are written."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.stats = KeyedTable(
            spark, f"{self.folder}/place_stats", PLACE_STATS_SCHEMA, ["place_id"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        running_stats_df = (
            stream_df.filter(is_valid())
            .groupBy("place_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )
        return {"stats": build_upsert_writer(running_stats_df, self.stats)}

    def result(self) -> DataFrame:
        return self.stats.read_or_empty()


class TrendingPlaces(StreamJob):
    """Rank the top places by rating count in each sliding window of seven calendar days.

    Ratings are pre-aggregated per place and day, so popular places do not cause skew. The daily
    counts are exploded into their seven windows only after the shuffle, and each micro-batch
    re-ranks only the windows that it affects.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.daily_counts = DailyTable(
            spark, f"{self.folder}/daily_counts", DAILY_PLACE_COUNTS_SCHEMA, "week"
        )
        self.leaders = KeyedTable(
            spark,
            f"{self.folder}/leaders",
            TRENDING_PLACES_SCHEMA,
            ["window_start", "rank"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = stream_df.filter(is_valid() & ~is_late()).select(
            "place_id", truncate_to_day("rated_at").alias("rated_on")
        )
        return {"leaders": build_batch_writer(on_time_df, self._store)}

    def result(self) -> DataFrame:
        return self.leaders.read_or_empty()

    def _store(self, ratings_df: DataFrame, label: str) -> None:
        daily_counts_df = ratings_df.groupBy("place_id", "rated_on").agg(
            F.count("*").alias("n_ratings")
        )
        incoming_df, metrics = checkpoint_with_metrics(
            daily_counts_df, days=F.collect_set("rated_on")
        )
        self.daily_counts.append(
            incoming_df.withColumn("week", truncate_to_week("rated_on")), label
        )

        window_starts = {
            day - timedelta(days=offset)
            for day in metrics["days"]
            for offset in range(WINDOW_DAYS)
        }
        window_ends = {
            start + timedelta(days=WINDOW_DAYS - 1) for start in window_starts
        }
        weeks = {
            day - timedelta(days=day.weekday()) for day in window_starts | window_ends
        }
        window_counts_df = (
            self.daily_counts.read(weeks)
            .repartition(get_shuffle_partitions(self.spark), "place_id")
            .withColumn("days_back", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .withColumn("window_start", F.date_sub("rated_on", "days_back"))
            .filter(F.col("window_start").isin(sorted(window_starts)))
            .groupBy("window_start", "place_id")
            .agg(F.sum("n_ratings").alias("n_ratings"))
        )
        top_places_df = top_per_group(
            window_counts_df,
            ["window_start"],
            [F.desc("n_ratings"), "place_id"],
            TOP_N_PLACES,
        )
        self.leaders.upsert(top_places_df, label)
