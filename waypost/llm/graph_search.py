"""Greedy beam search over a neighbour graph. Each hop advances all queries by joining with the graph's shards."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm import graph_walks
from waypost.llm.graph_walks import (
    ARRIVALS_SCHEMA,
    FRONTIERS_SCHEMA,
    REQUESTS_SCHEMA,
    VISITS_SCHEMA,
    WALKS_SCHEMA,
)
from waypost.llm.neighbour_graph import NeighbourGraph, estimate_graph_diameter
from waypost.llm.shipping import ship_library
from waypost.llm.vectors import is_comparable
from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import negated_distances, tile_winners
from waypost.operators.ranking import top_per_group
from waypost.operators.tiles import search_tiles
from waypost.scratch import Scratch
from waypost.workspace import cached, compute_num_partitions, pin

log = logging.getLogger(__name__)

RANDOM_ENTRIES = 32
MAX_BEAM_WIDTH = 6_400
AUDITED_QUERIES = 128
NODES_PER_AUDIT_PART = 512
# With at least this many queries, tune the beam width on the audit sample before running the full search.
REHEARSE_FROM = 8 * AUDITED_QUERIES
NODES_PER_SHARD = 2**14
BEAM_ENTRIES_PER_TASK = 2**19


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 200,
    max_hops: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query's own row.

    Each walk keeps the ``beam_width`` nearest nodes seen so far, and each hop visits the neighbours of the nodes
    just added to the beam. A walk starts from random nodes, plus the query's own node if it is in the graph.
    It stops when the beam no longer changes or after ``max_hops`` (default: twice the estimated graph diameter).

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double precision.
    Ties are broken by the smaller id. ``queries`` has columns ``vec_id`` and ``embedding``. Queries that are not
    valid for the graph return no rows, and duplicates are answered once. Queries with the same vector
    share a walk to avoid skew on any one node.
    """
    if not k <= min(graph.degree, beam_width - 1):
        raise ValueError(
            "k must be at most the graph's degree, and less than beam_width"
        )
    spark = queries.sparkSession
    ship_library(spark)
    n_shards = compute_num_partitions(spark, graph.size, NODES_PER_SHARD)
    shard_size = math.ceil(graph.size / n_shards) or 1
    sharded_nodes = graph.nodes.selectExpr(
        f"(node - 1) DIV {shard_size} AS shard", "node", "embedding", "neighbours"
    )
    sharded_nodes = sharded_nodes.repartition(n_shards, "shard").sortWithinPartitions(
        "shard"
    )
    with Scratch(spark) as scratch, cached(sharded_nodes) as shards:
        # Materialise the cache so Spark knows its partitioning and does not shuffle it again.
        shards.count()
        valid_queries = scratch.keep(_prepare_queries(queries, graph))
        walks, n_walks = scratch.keep_counted(
            _init_walks(valid_queries.select("walk", "target").distinct(), graph)
        )
        n_tasks = compute_num_partitions(
            spark, n_walks * beam_width, BEAM_ENTRIES_PER_TASK
        )
        search = _BeamSearch(shards, n_shards, shard_size, n_tasks, beam_width)
        visits = search.first_visits(walks)
        for _ in range(
            max_hops or 2 * estimate_graph_diameter(graph.size, graph.degree)
        ):
            is_active = F.array_size("fresh") > 0
            walks, metrics = scratch.keep_measured(
                search.take(walks, visits), n_walking=F.count_if(is_active)
            )
            if not metrics["n_walking"]:
                break
            visits = search.next_visits(walks)
        candidates = scratch.keep(_get_nearest_rows(walks, graph, 2 * k))
        neighbours = F.slice(
            F.filter("found", lambda row: row["vec_id"] != F.col("query_id")), 1, k
        )
        return pin(
            join_skew_aware(
                valid_queries, candidates, "walk", source=valid_queries, n_table=n_walks
            )
            .select("query_id", F.posexplode(neighbours).alias("index", "row"))
            .selectExpr("query_id", "index + 1 AS rank", "row.vec_id", "row.score")
        )


def search_with_min_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 200,
    min_recall: float = 0.92,
) -> DataFrame:
    """Run ``search_graph``, doubling the beam width and hop limit until the measured recall reaches ``min_recall``.

    Walks are independent, so for large query sets only the audit sample is retried and the full search runs once.
    Raises ``ValueError`` if recall is still too low at the maximum beam width; use a higher-degree graph in that case.
    """
    max_hops = 2 * estimate_graph_diameter(graph.size, graph.degree)
    audit_queries = _sample_audit_queries(queries, graph)
    ground_truth = pin(_find_exact_neighbours(graph, audit_queries, k))
    tune_on_sample = queries.count() >= REHEARSE_FROM
    while True:
        results = search_graph(
            graph, audit_queries if tune_on_sample else queries, k, beam_width, max_hops
        )
        recall = _compute_recall(ground_truth, results)
        log.info(
            "a beam of %d found %.1f%% of the nearest neighbours",
            beam_width,
            100 * recall,
        )
        if recall >= min_recall:
            return (
                search_graph(graph, queries, k, beam_width, max_hops)
                if tune_on_sample
                else results
            )
        if beam_width >= MAX_BEAM_WIDTH:
            raise ValueError(
                f"a beam of {beam_width} reaches a recall of only {recall:.3f}"
            )
        beam_width = 2 * beam_width
        max_hops = 2 * max_hops


def measure_recall(
    graph: NeighbourGraph, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results`` on a sample of the queries, or 1 if there are no true neighbours.

    The ``AUDITED_QUERIES`` lowest-hash queries are compared with every node in tiles, so cost is linear in graph size.
    """
    return _compute_recall(
        _find_exact_neighbours(graph, _sample_audit_queries(queries, graph), k), results
    )


def _sample_audit_queries(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    sample = (
        _prepare_queries(queries, graph)
        .orderBy(F.xxhash64("query_id", "walk"))
        .limit(AUDITED_QUERIES)
    )
    return pin(sample.selectExpr("query_id AS vec_id", "target AS embedding"))


def _find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> DataFrame:
    queries = queries.selectExpr("vec_id AS query", "embedding AS vector")
    queries = queries.withColumn(
        "part", F.expr(f"explode(sequence(0L, {graph.size // NODES_PER_AUDIT_PART}L))")
    )
    items = graph.nodes.selectExpr(
        f"node DIV {NODES_PER_AUDIT_PART} AS part",
        "explode(vec_ids) AS item",
        "embedding AS vector",
    )
    scan = partial(tile_winners, scorer=negated_distances, k=k + 1, decimals=None)
    candidates = search_tiles(queries, items, ["part"], scan).filter("query != item")
    return top_per_group(candidates, ["query"], [F.desc("score"), "item"], k)


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    hits = results.selectExpr("query_id AS query", "vec_id AS item", "1 AS hit")
    recall = (
        ground_truth.join(hits, ["query", "item"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _prepare_queries(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Return the distinct valid queries as ``query_id``, ``target`` vector and ``walk`` id (the vector's hash)."""
    valid = queries.filter(F.col("vec_id").isNotNull() & is_comparable(graph.length))
    return valid.selectExpr(
        "vec_id AS query_id", "embedding AS target", "xxhash64(embedding) AS walk"
    ).distinct()


def _euclidean_distance(column: str, other: str) -> Column:
    diffs = F.zip_with(column, other, lambda a, b: a.cast("double") - b.cast("double"))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _init_walks(targets: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Create ``WALKS_SCHEMA`` rows with an empty beam and entry points in ``fresh``. An empty graph yields no rows."""
    query_nodes = graph.nodes.selectExpr(
        "xxhash64(embedding) AS walk", "array_append(neighbours, node) AS home"
    )
    stride = max(1, graph.size // RANDOM_ENTRIES)
    offset = F.pmod("walk", max(1, graph.size))
    entries = F.transform(
        F.sequence(F.lit(1), F.lit(RANDOM_ENTRIES)),
        lambda i: offset + i.cast("bigint") * stride,
    )
    entries = F.transform(entries, lambda entry: entry % max(1, graph.size) + 1)
    walks = targets.filter(F.lit(graph.size > 0)).join(query_nodes, "walk", "left")
    return walks.select(
        "walk",
        F.col("target").cast("array<double>"),
        F.array().cast("array<bigint>").alias("nodes"),
        F.array().cast("array<double>").alias("distances"),
        F.array_union(entries, F.coalesce("home", F.array())).alias("fresh"),
    )


def _get_nearest_rows(walks: DataFrame, graph: NeighbourGraph, n: int) -> DataFrame:
    """Collect the ``score`` and ``vec_id`` of each walk's ``n`` nearest rows into the ``found`` array."""
    return (
        walks.select("walk", "target", F.explode(F.slice("nodes", 1, n)).alias("node"))
        .join(graph.nodes, "node")
        .select(
            "walk",
            _euclidean_distance("target", "embedding").alias("score"),
            F.explode("vec_ids").alias("vec_id"),
        )
        .groupBy("walk")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, n
            ).alias("found")
        )
    )


@dataclass(frozen=True)
class _BeamSearch:
    """Beam search steps, implemented as joins between walks and cached graph ``shards`` that are never reshuffled.

    No visited set is needed: a walk's distance cutoff (``bar``) never increases, so a rejected node cannot re-enter.
    """

    shards: DataFrame
    n_shards: int
    shard_size: int
    n_walk_tasks: int
    beam_width: int

    def first_visits(self, walks: DataFrame) -> DataFrame:
        """Return ``VISITS_SCHEMA`` rows for the entry points in ``fresh``."""
        return self._deal(
            walks.select("walk", "target", self._bar(), "fresh"), VISITS_SCHEMA
        )

    def next_visits(self, walks: DataFrame) -> DataFrame:
        """Return ``VISITS_SCHEMA`` rows for the neighbours of the ``fresh`` nodes."""
        active = walks.filter(F.array_size("fresh") > 0)
        node_type = np.min_scalar_type(self.n_shards * self.shard_size)
        requests = self._deal(active.select("walk", "fresh"), REQUESTS_SCHEMA)
        list_neighbours = partial(graph_walks.list_neighbours, node_type=node_type)
        frontiers = self._by_shard(
            requests, "neighbours", list_neighbours, FRONTIERS_SCHEMA
        )
        partition_frontier = partial(
            graph_walks.deal_frontier, node_type=node_type, shard_size=self.shard_size
        )
        return self._by_walk(
            active.select("walk", "target", self._bar()),
            frontiers,
            partition_frontier,
            VISITS_SCHEMA,
        )

    def take(self, walks: DataFrame, visits: DataFrame) -> DataFrame:
        """Compute distances to the visited nodes and merge the nearest into each walk's beam."""
        score_visits = partial(graph_walks.measure_visits, beam_width=self.beam_width)
        candidates = self._by_shard(visits, "embedding", score_visits, ARRIVALS_SCHEMA)
        update_beam = partial(graph_walks.admit, beam_width=self.beam_width)
        return self._by_walk(walks.drop("fresh"), candidates, update_beam, WALKS_SCHEMA)

    def _bar(self) -> Column:
        return F.coalesce(
            F.get("distances", self.beam_width - 1), F.lit(math.inf)
        ).alias("bar")

    def _deal(self, walks: DataFrame, schema: str) -> DataFrame:
        return walks.mapInArrow(
            partial(graph_walks.deal_fresh, shard_size=self.shard_size), schema
        )

    def _by_shard(
        self, df: DataFrame, column: str, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        shards = self.shards.select("shard", "node", column).groupBy("shard")
        cogrouped = (
            df.repartition(self.n_shards, "shard").groupBy("shard").cogroup(shards)
        )
        return cogrouped.applyInArrow(
            lambda requests, shard: func(requests, shard), schema
        )

    def _by_walk(
        self,
        walks: DataFrame,
        df: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        left, right = (
            side.repartition(self.n_walk_tasks, "walk").groupBy("walk")
            for side in (walks, df)
        )
        return left.cogroup(right).applyInArrow(
            lambda walk, responses: func(walk, responses), schema
        )
