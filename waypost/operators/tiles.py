"""Many-to-many matching within groups, partitioned into tiles so that no task processes a whole large group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.joins import broadcast_if_small
from waypost.operators.kernels import Scorer, tile_winners
from waypost.operators.ranking import top_per_group
from waypost.schemas import DOUBLE, struct_of
from waypost.workspace import checkpoint_with_count, get_shuffle_partitions

TILE_SIZES = {"query": 4096, "item": 16_384}
TILE = ("query_tile", "item_tile")


class Tiling:
    """Assigns rows to tiles so that each ``query``-``item`` pair in a group is co-located in exactly one tile."""

    def __init__(
        self,
        queries: DataFrame,
        items: DataFrame,
        group_cols: Sequence[str],
        items_per_tile: int | None = None,
    ):
        sizes = TILE_SIZES | {"item": items_per_tile or TILE_SIZES["item"]}
        self.group = list(group_cols)
        self.key = [*group_cols, *TILE]
        sides = queries.selectExpr(*group_cols, "'query' AS side").union(
            items.selectExpr(*group_cols, "'item'")
        )
        tile_counts = sides.groupBy(*group_cols).agg(
            *(
                F.expr(
                    f"int(greatest(1, ceil(count_if(side = '{side}') / {size}))) AS {side}_tiles"
                )
                for side, size in sizes.items()
            )
        )
        large_groups, n_large = checkpoint_with_count(
            tile_counts.filter("query_tiles > 1 OR item_tiles > 1")
        )
        self._large_groups = (
            broadcast_if_small(large_groups, n_large) if n_large else None
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Add the tile columns. For each side, hash its id column if present, or replicate rows to all its tiles."""
        if self._large_groups is None:
            return df.withColumns(dict.fromkeys(TILE, F.lit(0)))
        df = df.join(self._large_groups, self.group, "left")
        for side in TILE_SIZES:
            n_tiles = F.coalesce(f"{side}_tiles", F.lit(1))
            if side in df.columns:
                tile = F.pmod(F.xxhash64(side), n_tiles).cast("int")
            else:
                tile = F.explode(F.sequence(F.lit(0), n_tiles - 1))
            df = df.withColumn(f"{side}_tile", tile).drop(f"{side}_tiles")
        return df

    def spread(self, tiled: DataFrame) -> DataFrame:
        """Repartition by tile. An explicit count stops Spark from coalescing these small but expensive partitions."""
        return tiled.repartition(get_shuffle_partitions(tiled.sparkSession), *self.key)


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    excluded: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
    items_per_tile: int | None = None,
) -> DataFrame:
    """Apply ``search_fn`` to each tile and return ``query``, ``item``, ``score`` and the items' ``passthrough_cols``.

    ``search_fn`` receives two tables: the tile's queries unioned with its ``excluded`` (group, query, item) rows,
    and the tile's items. ``queries`` and ``items`` are read twice, so materialise expensive inputs with ``pin`` first.
    """
    # Re-alias one side's columns, as Spark cannot disambiguate them when both sides of a cogroup share lineage.
    items = items.select(*(F.col(name).alias(name) for name in items.columns))
    tiling = Tiling(queries, items, group_cols, items_per_tile)
    types = {
        field.name: field.dataType for field in (queries.schema["query"], *items.schema)
    }
    output_schema = struct_of(
        query=types["query"],
        item=types["item"],
        score=DOUBLE,
        **{name: types[name] for name in passthrough_cols},
    )
    tiled_queries = tiling.route(queries).withColumn(
        "item", F.lit(None).cast(types["item"])
    )
    if excluded is not None:
        tiled_queries = tiled_queries.unionByName(
            tiling.route(excluded), allowMissingColumns=True
        )
    left, right = (
        tiling.spread(side).groupBy(*tiling.key)
        for side in (tiled_queries, tiling.route(items))
    )
    return left.cogroup(right).applyInArrow(
        lambda query_table, item_table: search_fn(query_table, item_table),
        output_schema,
    )


def best_matches(
    queries: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    scorer: Scorer,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top ``k`` ``item`` rows for each ``query`` across its groups, with ``score`` and ``rank``.

    Each tile is scored as one matrix and emits only its top matches. Ties go to the smaller
    item, after rounding if ``decimals`` is given. Pairs in ``excluded`` are never returned.
    """
    candidates = search_tiles(
        queries,
        items,
        group_cols,
        partial(tile_winners, scorer=scorer, k=k, decimals=decimals),
        excluded,
    )
    score = F.col("score") if decimals is None else F.round("score", decimals)
    return top_per_group(candidates, ["query"], [score.desc(), "item"], k)
