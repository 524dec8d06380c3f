"""Executor-side functions for one hop of beam search over a neighbour graph.

The graph is sharded into contiguous node ranges. A walk sends each shard a single row with the requested
nodes packed as ``offsets``, so a visit costs two bytes and the target vector is shuffled once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waypost.llm.vectors import as_matrix

OFFSET_DTYPE = np.uint16
WALKS_SCHEMA = "walk bigint, target array<double>, nodes array<bigint>, distances array<double>, fresh array<bigint>"
REQUESTS_SCHEMA = "shard bigint, offsets binary, walk bigint"
VISITS_SCHEMA = f"{REQUESTS_SCHEMA}, target array<double>, bar double"
FRONTIERS_SCHEMA = "walk bigint, frontier binary"
ARRIVALS_SCHEMA = "walk bigint, nodes array<bigint>, distances array<double>"


def deal_fresh(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Partition each walk's ``fresh`` nodes by shard, emitting one row per walk and shard."""
    for batch in batches:
        for i, new_nodes in enumerate(batch["fresh"]):
            yield _partition_by_shard(
                batch.drop_columns("fresh").slice(i, 1),
                new_nodes.values.to_numpy(),
                shard_size,
            )


def list_neighbours(
    requests: pa.Table, shard: pa.Table, node_type: np.dtype
) -> pa.Table:
    """Return the distinct neighbours of each walk's requested nodes in one shard, as ``FRONTIERS_SCHEMA`` rows."""
    adjacency = shard.sort_by("node")["neighbours"].combine_chunks()
    frontiers = [
        _sorted_unique(
            adjacency.take(_unpack_offsets(packed))
            .flatten()
            .to_numpy()
            .astype(node_type)
        ).tobytes()
        for packed in requests["offsets"]
    ]
    return pa.table(
        {"walk": requests["walk"], "frontier": pa.array(frontiers, pa.binary())}
    )


def deal_frontier(
    walk: pa.Table, frontiers: pa.Table, node_type: np.dtype, shard_size: int
) -> pa.Table:
    """Partition the nodes in one walk's ``frontiers`` by shard, returning ``VISITS_SCHEMA`` rows."""
    nodes = np.frombuffer(b"".join(frontiers["frontier"].to_pylist()), node_type)
    return pa.Table.from_batches(
        [_partition_by_shard(walk.to_batches()[0], nodes, shard_size)]
    )


def measure_visits(visits: pa.Table, shard: pa.Table, beam_width: int) -> pa.Table:
    """Return each walk's nearest visited nodes in one shard within its distance cutoff, as ``ARRIVALS_SCHEMA`` rows."""
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    vectors = as_matrix(shard["embedding"]).astype(np.float64)
    candidates, distances = [], []
    for packed, target, cutoff in zip(
        visits["offsets"], visits["target"], visits["bar"].to_numpy()
    ):
        offsets = _unpack_offsets(packed)
        diffs = vectors.take(offsets, axis=0)
        diffs -= target.values.to_numpy()
        visit_distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        nearest = np.flatnonzero(visit_distances <= cutoff)
        if len(nearest) > beam_width:
            nearest = nearest[
                np.argsort(visit_distances[nearest], kind="stable")[:beam_width]
            ]
        candidates.append(nodes[offsets[nearest]])
        distances.append(visit_distances[nearest])
    columns = [
        visits["walk"],
        pa.array(candidates, pa.list_(pa.int64())),
        pa.array(distances, pa.list_(pa.float64())),
    ]
    return pa.table(columns, names=["walk", "nodes", "distances"])


def admit(walk: pa.Table, arrivals: pa.Table, beam_width: int) -> pa.Table:
    """Merge ``arrivals`` into the beam, keeping the nearest. Return a ``WALKS_SCHEMA`` row with new nodes in ``fresh``."""
    nodes, distances = (
        np.append(_values(walk, name), _values(arrivals, name))
        for name in ("nodes", "distances")
    )
    unique_indices = np.unique(nodes, return_index=True)[1]
    nearest = unique_indices[
        np.argsort(distances[unique_indices], kind="stable")[:beam_width]
    ]
    new_indices = nearest[nearest >= len(walk["nodes"][0])]
    beam = {
        "nodes": [nodes[nearest]],
        "distances": [distances[nearest]],
        "fresh": [nodes[new_indices]],
    }
    return pa.table({"walk": walk["walk"], "target": walk["target"], **beam})


def _partition_by_shard(
    walk: pa.RecordBatch, nodes: np.ndarray, shard_size: int
) -> pa.RecordBatch:
    shards, offsets = np.divmod(_sorted_unique(nodes).astype(np.int64) - 1, shard_size)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    packed = pa.array(
        [part.tobytes() for part in np.split(offsets.astype(OFFSET_DTYPE), starts)[1:]],
        pa.binary(),
    )
    copies = walk.take(np.zeros(len(starts), np.int64))
    return pa.record_batch(
        [shards[starts], packed, *copies.columns],
        names=["shard", "offsets", *walk.column_names],
    )


def _sorted_unique(nodes: np.ndarray) -> np.ndarray:
    sorted_nodes = np.sort(nodes)
    return np.append(
        sorted_nodes[:1], sorted_nodes[1:][sorted_nodes[1:] != sorted_nodes[:-1]]
    )


def _unpack_offsets(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), OFFSET_DTYPE)


def _values(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()
