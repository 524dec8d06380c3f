"""Generate synthetic users and ratings for training a recommender before real data is available."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.draws import DEFAULT_SEED, SeededRandom
from waypost.functions.ratings import (
    DEFAULT_AFFINITY_WEIGHTS,
    AffinityWeights,
    round_to_half_step,
)
from waypost.operators.joins import broadcast_if_small
from waypost.operators.ranking import NumberedRows, number_rows
from waypost.workspace import map_concurrently, compute_num_partitions

DRAWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Sampling:
    """User and rating counts per ``places_per_unit`` places (rounded up), and the rating model's parameters."""

    places_per_unit: int = 1500
    users_per_unit: int = 300
    ratings_per_unit: int = 5000
    attempts: int = 8
    base_rating: float = 2.5
    rating_per_weight: float = 0.4
    rating_noise: float = 0.6
    affinity: AffinityWeights = DEFAULT_AFFINITY_WEIGHTS
    seed: int = DEFAULT_SEED

    def n_users(self, n_places: int) -> int:
        """Return the number of users to generate for a catalogue of this size."""
        return math.ceil(n_places / self.places_per_unit) * self.users_per_unit

    def n_ratings(self, n_places: int) -> int:
        """Return the number of ratings to generate for a catalogue of this size."""
        return math.ceil(n_places / self.places_per_unit) * self.ratings_per_unit


DEFAULT_SAMPLING_SETTINGS = Sampling()


def choices(df: DataFrame, key_col: str) -> NumberedRows:
    """Number rows by the unique ``key_col``, so that sampling a row is an equi-join on ``choice``."""
    return number_rows(df, [key_col], "choice")


def dense_choices(df: DataFrame, key_col: str, n_rows: int) -> NumberedRows:
    """Like ``choices``, for rows whose ``key_col`` already runs from 1 to ``n_rows``."""
    return NumberedRows(df.withColumn("choice", F.col(key_col)), n_rows)


def sample_users(
    places: DataFrame, n_users: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate users with a uniformly sampled home district and two distinct preferred types."""
    spark = places.sparkSession
    districts, types = map_concurrently(
        spark,
        lambda field: choices(places.select(field).dropna().distinct(), field),
        ["district", "place_type"],
    )
    rng = SeededRandom(seed, ("user_id",))
    first_type = rng.index("first type", types.size)
    # A cyclic offset of 1 to n - 1 from the first type samples the remaining types uniformly.
    second_type = (first_type + rng.index("second type", types.size - 1) - 1) % max(
        types.size, 1
    ) + 1
    users = _generate_ids(spark, "user_id", n_users).withColumns(
        {
            "home_district": rng.index("home", districts.size),
            "first_type": first_type,
            "second_type": second_type if types.size > 1 else F.lit(0),
        }
    )
    for column, options in (
        ("home_district", districts),
        ("first_type", types),
        ("second_type", types),
    ):
        lookup = broadcast_if_small(options.rows.toDF("value", column), options.size)
        users = (
            users.join(lookup, column, "left")
            .withColumn(column, F.col("value"))
            .drop("value")
        )
    return users.select(
        "user_id",
        "home_district",
        F.concat_ws("|", "first_type", "second_type").alias("preferred_types"),
    )


def sample_ratings(
    travellers: NumberedRows,
    places: NumberedRows,
    settings: Sampling = DEFAULT_SAMPLING_SETTINGS,
) -> DataFrame:
    """Generate ratings by rejection sampling, biased towards places that match each user's preferences.

    Each draw picks a user and samples places until one is accepted, with probability proportional to
    its weight. If every attempt is rejected, a fallback place is accepted at the base weight. Attempts are
    generated as rows rather than in a loop, and stop at the first threshold that even the base weight would pass.
    """
    affinity = settings.affinity
    fallback_attempt = settings.attempts + 1
    draw_rng = SeededRandom(settings.seed, ("draw_id",))
    attempt_rng = SeededRandom(settings.seed, ("draw_id", "attempt"))
    thresholds = F.array(
        *(
            draw_rng.uniform(f"attempt {attempt}") * affinity.highest
            for attempt in range(1, fallback_attempt)
        ),
        F.lit(-1.0),
    )
    last_attempt = F.expr(
        f"int(array_position(transform(bars, bar -> bar < {affinity.base}), true))"
    )

    users = travellers.rows.select(
        "choice", "user_id", "home_district", "preferred_types"
    )
    candidate_places = places.rows.select(
        "choice", "place_id", "place_type", "district", "grade"
    )
    attempts = (
        _generate_ids(users.sparkSession, "draw_id", settings.n_ratings(places.size))
        .withColumn("choice", draw_rng.index("user", travellers.size))
        .join(broadcast_if_small(users, travellers.size), "choice")
        .withColumn("bars", thresholds)
        .select(
            "*", F.posexplode(F.slice("bars", 1, last_attempt)).alias("attempt", "bar")
        )
        .withColumn("choice", attempt_rng.index("place", places.size))
        .join(broadcast_if_small(candidate_places, places.size), "choice")
    )
    is_fallback = F.col("attempt") == settings.attempts
    accepted = (
        attempts.withColumn(
            "weight", F.when(is_fallback, affinity.base).otherwise(affinity.weight())
        )
        .filter("bar < weight")
        .groupBy("draw_id", "user_id")
        .agg(
            *(
                F.min_by(name, "attempt").alias(name)
                for name in ("place_id", "weight", "attempt")
            )
        )
    )
    mean = F.col("weight") * settings.rating_per_weight + settings.base_rating
    rating = round_to_half_step(mean + draw_rng.normal("noise") * settings.rating_noise)
    return accepted.select(
        "draw_id",
        "user_id",
        "place_id",
        "weight",
        is_fallback.alias("is_fallback"),
        rating.alias("rating"),
    )


def _generate_ids(spark: SparkSession, id_col: str, n_rows: int) -> DataFrame:
    return spark.range(
        1,
        n_rows + 1,
        numPartitions=compute_num_partitions(spark, n_rows, DRAWS_PER_TASK),
    ).toDF(id_col)
