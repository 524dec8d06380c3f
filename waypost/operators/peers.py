"""Nearest-neighbour search over standardised district profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.numeric import norm
from waypost.operators.kernels import negated_distances
from waypost.operators.profiles import Profiles
from waypost.operators.ranking import collect_in_rank_order, number_rows, top_per_group
from waypost.operators.tiles import best_matches
from waypost.workspace import pin

N_PEERS = 3
DISTANCE_DECIMALS = 6
RUN_LENGTH = 1024
BANDS_PER_DOUBLING = 32


def find_similar_districts(profiles: Profiles, k: int = N_PEERS) -> DataFrame:
    """Return ``district``, ``rank``, ``peer_district`` and Euclidean ``distance``, breaking ties by ascending name.

    Districts with identical profiles share one search, and only the first ``k + 1`` of them are
    candidate peers. Spurious district values with only a place or two therefore add almost no work.
    """
    candidates = top_per_group(
        profiles.standardised(), ["counts"], ["district"], k + 1, "copy"
    )
    nearest = _find_nearest_neighbours(
        candidates.selectExpr("district AS item", "copy", "counts", "vector"), k + 1
    )
    peer = F.struct(
        F.col("item").alias("peer_district"), F.abs("score").alias("distance")
    )
    peers_by_profile = nearest.groupBy("counts").agg(
        collect_in_rank_order(peer).alias("peers")
    )
    peers_excluding_self = F.slice(
        F.filter("peers", lambda x: x.peer_district != F.col("district")), 1, k
    )
    return (
        profiles.rows.join(peers_by_profile, "counts")
        .select(
            "district", F.posexplode(peers_excluding_self).alias("position", "peer")
        )
        .selectExpr("district", "position + 1 AS rank", "peer.*")
    )


def _find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each distinct profile, including itself.

    A first pass over points with similar norms gives each profile a search radius. The distance between two
    vectors is at least the difference of their norms, so the second pass only searches norm bands within that radius.
    """
    points, n_points = number_rows(
        points.withColumn("length", norm("vector")), ["length", "item"], "position"
    )
    n_runs = max(n_points // max(RUN_LENGTH, k), 1)
    points = points.withColumn(
        "run", F.expr(f"(position - 1) * {n_runs} DIV {max(n_points, 1)}")
    )
    queries = points.filter("copy = 1").withColumnRenamed("item", "query")
    nearest = best_matches(
        queries, points, ["run"], negated_distances, k, decimals=DISTANCE_DECIMALS
    )
    if n_runs > 1:
        radius = F.abs("score") + 2 * 10.0**-DISTANCE_DECIMALS
        bands = F.sequence(
            _norm_band(F.col("length") - radius), _norm_band(F.col("length") + radius)
        )
        with_radius = queries.join(nearest.filter(F.col("rank") == k), "query")
        probes = pin(
            with_radius.select("query", "vector", F.explode(bands).alias("band"))
        )
        banded = points.withColumn("band", _norm_band(F.col("length")))
        nearest = best_matches(
            probes, banded, ["band"], negated_distances, k, decimals=DISTANCE_DECIMALS
        )
    return nearest.join(queries.select("query", "counts"), "query")


def _norm_band(vector_norm: Column) -> Column:
    return F.floor(F.log2(F.greatest(vector_norm, F.lit(0.0)) + 1) * BANDS_PER_DOUBLING)
