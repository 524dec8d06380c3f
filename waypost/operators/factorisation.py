"""Rating model: explicit-feedback matrix factorisation using alternating least squares (ALS).

Each user and place is hashed to a home block. The rated pairs are partitioned once by user and once by
place, and are never reshuffled. Each step solves one side's vectors block by block and sends them to the other
side as packed messages, in a single shuffle. Blocks in a group share a shuffle partition: a vector is written once
per group that needs it, and each block filters the group's message stream for the vectors it uses.
The block spills those to local disk and loads only the vectors for one chunk of its pairs at a time.

To avoid skew, a hot place's pairs are not collected in its home block. Instead, its raters' blocks each send it
partial sums of its normal equations, and likewise for a hot user. The totals are the same either way, so the
model is independent of the number of blocks, of which ids are treated as hot, and of row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from waypost.functions.draws import DEFAULT_SEED, SeededRandom
from waypost.functions.numeric import dot
from waypost.functions.ratings import is_valid
from waypost.operators.joins import broadcast_if_few_rows, join_skew_aware
from waypost.operators.kernels import to_lists, to_matrix
from waypost.operators.least_squares import (
    BLOCKS,
    DampedMean,
    Ridge,
    Step,
    pack_blocks,
    solve_ridge,
    to_parcels,
)
from waypost.schemas import LONG, RATING_VALUES_SCHEMA, TEXT, struct_of
from waypost.scratch import Scratch
from waypost.workspace import (
    cached,
    map_concurrently,
    compute_num_partitions,
    pin,
    checkpoint_with_count,
)

SIDES = ("place", "user")
OTHER_SIDE = {"user": "place", "place": "user"}
ID_COLUMNS = ("user_id", "place_id")
FACTORS_SCHEMA = struct_of(
    side=TEXT, entity_id=LONG, n_ratings=LONG, factors=ArrayType(FloatType())
)

PAIRS_PER_BLOCK = 6_000_000
IDS_PER_BLOCK = 1_500_000
BLOCKS_PER_GROUP = 16
HOT_ID_MIN_PAIRS = 250_000
BINS_PER_HOT_ID = 16
ITERATIONS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class ModelSettings:
    """ALS hyperparameters. The same settings and ratings always produce the same factors."""

    n_factors: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.n_factors, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"factors, iterations and regularisation must be positive: {self}"
            )


DEFAULT_MODEL_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class RatingModel:
    """A fitted model, with one ``FACTORS_SCHEMA`` row per user and place that has a rating, keyed by original id."""

    factors: DataFrame
    settings: ModelSettings

    def side(self, side: str) -> DataFrame:
        """Return ``<side>_id`` and ``<side>_factors`` for all users or all places."""
        side_factors = self.factors.filter(F.col("side") == side)
        return side_factors.selectExpr(
            f"entity_id AS {side}_id", f"factors AS {side}_factors"
        )

    def predict(self, pairs: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add ``pred_rating``, dropping pairs with an unseen user or place. See ``join_skew_aware`` for ``source``."""
        scored = pairs
        for side in SIDES:
            scored = join_skew_aware(
                scored, self.side(side), f"{side}_id", source=source
            )
        prediction = dot("user_factors", "place_factors", self.settings.n_factors)
        return scored.select(*pairs.columns, prediction.alias("pred_rating"))


@dataclass(frozen=True)
class TrainingSet:
    """Rated pairs partitioned into user and place blocks, reusable across model fits.

    ``layouts`` has one row per pair, and ``blocks`` one row per block. ``seats`` holds each side's slots:
    RDDs that contain one block from every group, partitioned by group.
    """

    layouts: dict[str, DataFrame]
    blocks: dict[str, DataFrame]
    seats: dict[str, list[RDD]]
    n_groups: int
    mean_rating: float | None

    def fit(self, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> RatingModel:
        """Fit a model. The initial user vectors depend only on the seed and the user id."""
        return RatingModel(pin(self.factors(settings)), settings)

    def factors(self, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
        """Compute a model's ``FACTORS_SCHEMA`` rows. Materialise or save them before the training set is closed."""
        rng = SeededRandom(settings.seed, ("id",))
        initial_vector = F.array(
            *(rng.uniform(f"factor {i}") for i in range(settings.n_factors))
        )
        vectors = self.alternate(
            Ridge(settings.n_factors, settings.regularisation),
            initial_vector,
            settings.iterations,
        )
        return vectors.withColumn("vector", F.col("vector").cast("array<float>")).toDF(
            *FACTORS_SCHEMA.names
        )

    def alternate(
        self, solver: Ridge | DampedMean, initial_vector: Column, iterations: int
    ) -> DataFrame:
        """Alternately refit places and users from each user's ``initial_vector``, which may reference their ``id``.

        Returns ``side``, ``entity_id``, ``n_ratings`` and ``vector``. Materialise the result before the training
        set is closed.
        """
        step = Step(solver)
        user_blocks = self.blocks["user"]
        initial = user_blocks.select(
            F.col("home") % self.n_groups, F.explode("ids").alias("id")
        ).withColumn("vector", initial_vector)
        messages = _map_blocks(
            self._delivered("user", initial.rdd.mapPartitions(to_parcels)), step.begin
        )
        for iteration in range(1, iterations):
            for side in SIDES:
                messages = _map_blocks(self._delivered(side, messages), step.pass_on)
            if (
                iteration % ITERATIONS_PER_CHECKPOINT == 0
                and iteration < iterations - 1
            ):
                messages.persist().checkpoint()
                messages.count()
                messages.unpersist()
        place_inputs = self._delivered("place", messages)
        user_inputs = self._delivered("user", _map_blocks(place_inputs, step.pass_on))

        def solve_side(side: str, inputs: list[RDD]) -> DataFrame:
            schema = "entity_id bigint, n_ratings bigint, vector array<double>"
            vectors = user_blocks.sparkSession.createDataFrame(
                _map_blocks(inputs, step.report), schema, verifySchema=False
            )
            return vectors.select(F.lit(side).alias("side"), "*")

        return solve_side("user", user_inputs).union(solve_side("place", place_inputs))

    def _delivered(self, side: str, messages: RDD) -> list[RDD]:
        """Return one RDD per slot, in which each partition holds a block followed by its group's messages."""
        messages_by_group = messages.partitionBy(self.n_groups)
        # A union of co-partitioned RDDs concatenates corresponding partitions without a shuffle.
        return [slot.union(messages_by_group) for slot in self.seats[side]]


@contextmanager
def training_set(ratings: DataFrame) -> Iterator[TrainingSet]:
    """Partition the valid ``ratings`` into blocks and cache them until the context exits."""
    spark = ratings.sparkSession
    aggregates = F.count("*").alias("n_ratings"), F.sum("rating").cast("double").alias(
        "total"
    )
    with Scratch(spark) as scratch, ExitStack() as caches:
        pairs, stats = scratch.keep_measured(
            ratings.filter(is_valid()).groupBy(*ID_COLUMNS).agg(*aggregates),
            n_pairs=F.count("*"),
            mean=F.sum("total") / F.sum("n_ratings"),
            n_ids=F.approx_count_distinct("user_id")
            + F.approx_count_distinct("place_id"),
        )
        n_blocks = max(
            compute_num_partitions(spark, stats["n_pairs"], PAIRS_PER_BLOCK),
            compute_num_partitions(spark, stats["n_ids"], IDS_PER_BLOCK),
        )
        pairs_per_id = 2 * stats["n_pairs"] / max(stats["n_ids"], 1)
        n_groups = _choose_group_count(
            n_blocks, spark.sparkContext.defaultParallelism, pairs_per_id
        )
        flagged = _with_hot_flags(pairs, stats["n_pairs"])
        pack = partial(pack_blocks, n_groups=n_groups)
        layouts = {
            side: _partition_into_blocks(flagged, side, n_blocks) for side in SIDES
        }
        blocks = {
            side: caches.enter_context(cached(layouts[side].mapInArrow(pack, BLOCKS)))
            for side in SIDES
        }
        slots = map_concurrently(
            spark,
            lambda side: _assign_blocks_to_slots(blocks[side], n_blocks, n_groups),
            SIDES,
        )
        yield TrainingSet(
            layouts, blocks, dict(zip(SIDES, slots)), n_groups, stats["mean"]
        )


def train(
    ratings: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> RatingModel:
    """Fit a model to all valid ratings. Repeated ratings of a pair count as separate observations."""
    with training_set(ratings) as dataset:
        return dataset.fit(settings)


def solve_factors(model: RatingModel, ratings: DataFrame, side: str) -> DataFrame:
    """Return one side's ``FACTORS_SCHEMA`` rows that minimise the loss on ``ratings``, with the other side fixed.

    The normal equations are means over ratings, so they are aggregated before the shuffle and
    each user or place reaches the solver as one small row, however many ratings it has.
    """
    other = OTHER_SIDE[side]
    regularisation = model.settings.regularisation
    outer_product = F.expr(
        f"flatten(transform({other}_factors, x -> transform(concat({other}_factors, array(rating)), y -> x * y)))"
    )
    moments = (
        join_skew_aware(
            ratings.select(*RATING_VALUES_SCHEMA.names),
            model.side(other),
            f"{other}_id",
            source=ratings,
        )
        .groupBy(F.col(f"{side}_id").alias("entity_id"))
        .agg(
            F.count("*").alias("n_ratings"),
            vector_to_array(Summarizer.mean(array_to_vector(outer_product))).alias(
                "moments"
            ),
        )
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = solve_ridge(to_matrix(batch["moments"]), regularisation).astype(
                np.float32
            )
            factors = to_lists(vectors, np.full(vectors.shape, True))
            yield batch.drop_columns("moments").append_column("factors", factors)

    return moments.select(F.lit(side).alias("side"), "*").mapInArrow(
        solve_batches, FACTORS_SCHEMA
    )


def _choose_group_count(n_blocks: int, n_cores: int, pairs_per_id: float) -> int:
    """Choose enough groups for the blocks that run concurrently; later blocks reuse those groups.

    While there are fewer groups than pairs per id, an extra group would also need most vectors, adding shuffle
    writes while barely reducing each block's reads. Above that threshold it is cheaper to keep every group small.
    """
    n_small_groups = math.ceil(n_blocks / BLOCKS_PER_GROUP)
    return (
        n_small_groups
        if n_small_groups > pairs_per_id
        else math.ceil(min(n_blocks, n_cores) / BLOCKS_PER_GROUP)
    )


def _assign_blocks_to_slots(
    blocks: DataFrame, n_blocks: int, n_groups: int
) -> list[RDD]:
    """Split cached blocks into one RDD per slot. Populates the cache first, so no two slots compute the same block."""
    blocks.count()
    slots = (
        blocks.filter(F.col("home").between(start, start + n_groups - 1))
        for start in range(0, n_blocks, n_groups)
    )
    return [
        slot.select(F.col("home") % n_groups, "block").rdd.partitionBy(n_groups)
        for slot in slots
    ]


def _map_blocks(
    slots: list[RDD], func: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> RDD:
    """Apply ``func`` to every block, with one task per block.

    It is applied after the union, so downstream transformations share its Python worker instead of starting another.
    """
    sc = slots[0].context
    # An empty RDD with a different partitioner stops the union from merging the slots' partitions.
    empty_rdd = sc.emptyRDD().partitionBy(1, hash)
    return sc.union([*slots, empty_rdd]).mapPartitions(func)


def _find_hot_ids(pairs: DataFrame, n_pairs: int) -> tuple[DataFrame | None, int]:
    """Return the ``key`` and ``id`` of every hot id, and the number of hot ids.

    A hot id alone takes its hash bin to the threshold, so only the ids in such bins are counted individually.
    """
    n_bins = BINS_PER_HOT_ID * (n_pairs // HOT_ID_MIN_PAIRS + 1)
    ids = pairs.unpivot([], list(ID_COLUMNS), "key", "id").withColumn(
        "bin", F.pmod(F.xxhash64("id"), n_bins)
    )
    meets_threshold = F.col("count") >= HOT_ID_MIN_PAIRS
    hot_bins, n_hot_bins = checkpoint_with_count(
        ids.groupBy("key", "bin").count().filter(meets_threshold)
    )
    if not n_hot_bins:
        return None, 0
    candidates = ids.join(
        broadcast_if_few_rows(hot_bins, n_hot_bins), ["key", "bin"], "left_semi"
    )
    return checkpoint_with_count(
        candidates.groupBy("key", "id").count().filter(meets_threshold)
    )


def _with_hot_flags(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Add ``is_hot_user`` and ``is_hot_place``."""
    hot_ids, n_hot = _find_hot_ids(pairs, n_pairs)
    if not n_hot:
        return pairs.withColumns({f"is_hot_{side}": F.lit(False) for side in SIDES})
    flagged = pairs
    for side in SIDES:
        hot_flags = hot_ids.filter(f"key = '{side}_id'").selectExpr(
            f"id AS {side}_id", f"true AS is_hot_{side}"
        )
        flagged = join_skew_aware(
            flagged, hot_flags, f"{side}_id", "left", source=pairs, n_table=n_hot
        ).fillna(False)
    return flagged


def _partition_into_blocks(pairs: DataFrame, side: str, n_blocks: int) -> DataFrame:
    """Assign each pair to the ``home`` block of its ``own`` id, with one partition per block.

    A hot id keeps only its pairs with other hot ids. Its remaining pairs become routing rows without ratings, one
    per block that holds them, which say where to send its vector. Block ids that can be derived from an id are
    added after the shuffle.
    """
    other = OTHER_SIDE[side]

    def get_block_id(id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), n_blocks).cast("int")

    pairs = pairs.selectExpr(
        "*", f"bigint({side}_id) AS own", f"bigint({other}_id) AS other"
    )
    is_aggregated_remotely = F.expr(f"is_hot_{side} AND NOT is_hot_{other}")
    local_pairs = pairs.filter(~is_aggregated_remotely).selectExpr(
        "own",
        "other",
        "n_ratings",
        "total",
        f"is_hot_{other} AND NOT is_hot_{side} AS is_summed_here",
    )
    routes = pairs.filter(is_aggregated_remotely).select(
        "own",
        F.lit(False).alias("is_summed_here"),
        get_block_id("other").alias("other_home"),
    )
    return (
        local_pairs.unionByName(routes.distinct(), allowMissingColumns=True)
        .repartitionById(n_blocks, get_block_id("own"))
        .sortWithinPartitions("own", "other")
        .withColumns(
            {
                "home": get_block_id("own"),
                "other_home": F.coalesce("other_home", get_block_id("other")),
            }
        )
    )
