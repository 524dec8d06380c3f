"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.joins import join_skew_aware
from waypost.operators.kernels import merge_remaining
from waypost.workspace import checkpoint_with_count

EDGES_FOR_ONE_TASK = 100_000

DataFrameWithCount = tuple[DataFrame, int]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, label each ``node`` with the smallest node id in its ``component``.

    Each iteration merges every node into its lowest-hash neighbour (possibly itself) and keeps the
    edges between merged nodes. Rehashing on each iteration shrinks any graph geometrically,
    including long chains (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
    Local Contractions", 2018). Joins on high-degree nodes or large components are salted. Once at most
    ``EDGES_FOR_ONE_TASK`` edges remain, a single task merges them, avoiding a long tail of nearly
    empty iterations. ``edges`` is read more than once, so materialise it first if it is expensive to compute.
    """
    parent_maps = []
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, node, node, node, other, other, other, other, node) AS (node, near)"
        )
        min_hash_neighbour = F.min_by("near", F.xxhash64(F.lit(iteration), "near"))
        parent_maps.append(
            checkpoint_with_count(
                neighbours.groupBy("node").agg(min_hash_neighbour.alias("root"))
            )
        )
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "node", parent_maps[-1], edges),
            "other",
            parent_maps[-1],
            edges,
        )
        edges, n_edges = checkpoint_with_count(
            contracted.filter("node != other").distinct()
        )
        if n_edges <= EDGES_FOR_ONE_TASK:
            break
    if n_edges:
        parent_maps.append(
            checkpoint_with_count(
                edges.coalesce(1).mapInArrow(merge_remaining, parent_maps[0][0].schema)
            )
        )

    # Later mappings are smaller, so resolving roots in reverse order joins the full node set only once.
    roots, n_roots = parent_maps.pop()
    for parent_map, _ in reversed(parent_maps):
        roots, n_roots = checkpoint_with_count(
            _replace_with_parent(parent_map, "root", (roots, n_roots), parent_map)
        )
    component_ids, n_components = checkpoint_with_count(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return join_skew_aware(
        roots, component_ids, "root", source=roots, n_table=n_components
    ).select("node", "component")


def _replace_with_parent(
    df: DataFrame, column: str, parents: DataFrameWithCount, source: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its parent. Nodes without a parent are final roots and stay unchanged."""
    parent_map, n_nodes = parents
    joined = join_skew_aware(
        df,
        parent_map.toDF(column, "parent"),
        column,
        "left",
        source=source,
        n_table=n_nodes,
    )
    return joined.withColumn(column, F.coalesce("parent", column)).select(*df.columns)
