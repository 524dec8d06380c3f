"""The matrix arithmetic that runs inside tasks, on Arrow batches of bounded size.

The module travels to the executors with each task, so they need NumPy and Arrow but not this
package. It must therefore import nothing else from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About a megabyte of scores, so that repeated passes over them stay in the processor's cache.
SCORE_BATCH_SIZE = 2**18
SEGMENT_LENGTH = 1024
QUERY_BATCH_SIZE = 256
MEMBER_BATCH_SIZE = 256
# Predictions are single precision, so a bound on them needs this much slack.
NORM_TOLERANCE_FACTOR = 1 + 1e-6

# From a table of queries and one of items to the matrix of their scores.
Scorer = Callable[[pa.Table, pa.Table], np.ndarray]
# From the overlap of two sets and their sizes to a score. Plain arithmetic, so it takes arrays and columns alike.
Similarity = Callable[[Any, Any, Any], Any]
# One value for each member of each set, end to end, or one for all.
Weights = np.ndarray | np.floating


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_lists(matrix: np.ndarray, keep: np.ndarray) -> pa.Array:
    """One list per row of ``matrix``, holding the cells where ``keep`` is true."""
    return pa.ListArray.from_arrays(
        np.append(0, keep.sum(axis=1).cumsum()).astype(np.int32), matrix[keep]
    )


def find_indices(values: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each value stands in ``among``, or -1."""
    return pc.index_in(values, value_set=among).fill_null(-1).to_numpy()


def mask_scores(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray, penalty: float = np.inf
) -> None:
    """Make the given cells ineligible, or lower them by ``penalty``, ignoring those outside the matrix."""
    inside = (rows >= 0) & (columns >= 0)
    scores[rows[inside], columns[inside]] -= penalty


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest eligible scores, best first and padded with -1.

    Ties go to the earlier column. Taking the maximum ``k`` times costs the same however many
    scores are equal, which a partial sort does not.
    """
    best = np.empty((len(scores), k), np.int64)
    for chunk in _split_into_chunks(np.arange(len(scores)), scores.shape[1]):
        remaining = scores[chunk]
        rows = np.arange(len(chunk))
        for rank in range(k):
            columns = remaining.argmax(axis=1)
            best[chunk, rank] = np.where(
                remaining[rows, columns] > -np.inf, columns, -1
            )
            remaining[rows, columns] = -np.inf
    return best


def tile_winners(
    asking: pa.Table,
    offered: pa.Table,
    scorer: Scorer,
    k: int,
    decimals: int | None,
    penalty: float = np.inf,
) -> pa.Table:
    """``query``, ``item`` and ``score`` of each query's ``k`` best items in one tile.

    The rows of ``asking`` that name an item are not queries but pairs whose score loses ``penalty``.
    """
    barred = asking.filter(asking["item"].is_valid())
    queries = asking.filter(asking["item"].is_null())
    items = offered.sort_by("item")
    barred_items = find_indices(barred["item"], items["item"])
    winners = [
        pa.table(
            {
                "query": queries["query"][:0],
                "item": items["item"][:0],
                "score": np.zeros(0),
            }
        )
    ]
    for start in range(0, len(queries) if len(items) else 0, QUERY_BATCH_SIZE):
        chunk = queries[start : start + QUERY_BATCH_SIZE]
        scores = scorer(chunk, items)
        mask_scores(
            scores, find_indices(barred["query"], chunk["query"]), barred_items, penalty
        )
        best = top_k_columns(scores if decimals is None else scores.round(decimals), k)
        rows = np.nonzero(best >= 0)[0]
        columns = best[best >= 0]
        found = [
            chunk["query"].take(rows),
            items["item"].take(columns),
            scores[rows, columns].astype(np.float64),
        ]
        winners.append(pa.table(found, names=["query", "item", "score"]))
    return pa.concat_tables(winners)


def search_by_descending_norm(
    users: np.ndarray, skipped: pa.Array, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each user's ``k`` best ids and scores among ``vectors``, which are sorted by falling length.

    A dot product is at most the product of the two lengths, so a user is finished as soon as the
    next vector is too short to reach their k-th score. That length is the third result.
    """
    user_lengths = np.maximum(
        np.linalg.norm(users, axis=1) * NORM_TOLERANCE_FACTOR, np.finfo(np.float32).tiny
    )
    best_ids = np.zeros((len(users), k), np.int64)
    best_scores = np.full((len(users), k), -np.inf)
    for start in range(0, len(ids), SEGMENT_LENGTH):
        by_id = start + np.argsort(ids[start : start + SEGMENT_LENGTH])
        segment_ids = ids[by_id]
        segment = vectors[by_id].T
        unfinished = np.flatnonzero(
            best_scores[:, -1] <= user_lengths * np.linalg.norm(vectors[start])
        )
        for rows in _split_into_chunks(unfinished, SEGMENT_LENGTH):
            scores = users[rows] @ segment
            has_rival = scores.max(axis=1).astype(np.float32) >= best_scores[rows, -1]
            rows = rows[has_rival]
            scores = scores[has_rival].astype(np.float32)
            seen = skipped.take(rows)
            mask_scores(
                scores,
                _list_parent_indices(seen),
                find_indices(seen.flatten(), pa.array(segment_ids)),
            )

            columns = top_k_columns(scores, k)
            found = np.where(
                columns >= 0, np.take_along_axis(scores, columns, axis=1), -np.inf
            )
            merged_ids = np.hstack([best_ids[rows], segment_ids[columns]])
            merged_scores = np.hstack([best_scores[rows], found])
            order = np.lexsort((merged_ids, -merged_scores))[:, :k]
            best_ids[rows] = np.take_along_axis(merged_ids, order, axis=1)
            best_scores[rows] = np.take_along_axis(merged_scores, order, axis=1)
    return best_ids, best_scores, np.maximum(best_scores[:, -1] / user_lengths, 0)


def count_partners(lists: pa.Table) -> pa.Table:
    """In how many of a ``slot``'s lists of ``partners`` each one stands, where that is at least ``needed``."""
    slots, first_rows, owner_of_row = np.unique(
        lists["slot"], return_index=True, return_inverse=True
    )
    partners = pc.list_flatten(lists["partners"]).to_numpy()
    span = partners.max() + 1
    cells, counts = np.unique(
        owner_of_row[_list_parent_indices(lists["partners"])] * span + partners,
        return_counts=True,
    )
    owners = cells // span
    kept = counts >= lists["needed"].to_numpy()[first_rows][owners]
    return pa.table(
        {
            "slot": slots[owners[kept]],
            "other_slot": cells[kept] % span,
            "n_users": counts[kept],
        }
    )


def label_components(
    ends: np.ndarray, partners: np.ndarray, n_nodes: int
) -> np.ndarray:
    """The first node that each of ``n_nodes`` is connected with, by edges that are given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[ends] != roots[partners]).any():
        np.minimum.at(roots, roots[ends], roots[partners])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def merge_remaining(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """From a few edges ``(node, other)`` to each ``node`` with the ``root`` that stands for its component."""
    edges = pa.Table.from_batches(batches)
    nodes, ends = np.unique(
        np.append(edges["node"], edges["other"]), return_inverse=True
    )
    roots = label_components(ends, np.roll(ends, len(edges)), len(nodes))
    return [pa.record_batch({"node": nodes, "root": nodes[roots]})]


def dot_products(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """The product of each query's ``vector`` with each item's, in single precision."""
    return (to_matrix(queries["vector"]) @ to_matrix(items["vector"]).T).astype(
        np.float32
    )


def negated_distances(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Minus the Euclidean distance. Differences are taken first, so equal vectors give exactly 0."""
    axes = zip(to_matrix(queries["vector"]).T, to_matrix(items["vector"]).T)
    return -np.sqrt(sum(np.subtract.outer(left, right) ** 2 for left, right in axes))


def set_similarities(
    queries: pa.Table, items: pa.Table, similarity: Similarity, min_shared: int
) -> np.ndarray:
    """The ``similarity`` of sets with ``members`` and a ``size``; those that share too few are ineligible."""
    n_shared = _weighted_overlaps(
        queries["members"], np.float32(1), items["members"], np.float32(1)
    )
    scores = similarity(
        n_shared, queries["size"].to_numpy()[:, None], items["size"].to_numpy()
    )
    return np.where(n_shared >= min_shared, scores, -np.inf)


def jaccard(n_shared: Any, size: Any, other_size: Any) -> Any:
    """The share of two sets' union that lies in both."""
    return n_shared / (size + other_size - n_shared)


def cosine(n_shared: Any, size: Any, other_size: Any) -> Any:
    """The overlap of two sets over the geometric mean of their sizes."""
    return n_shared / (1.0 * size * other_size) ** 0.5


def _weighted_overlaps(
    sets: pa.ChunkedArray,
    weights: Weights,
    other_sets: pa.ChunkedArray,
    other_weights: Weights,
) -> np.ndarray:
    """For each pair of sets, the summed products of the weights of their common members."""
    vocabulary = pc.unique(pc.list_flatten(other_sets))
    vocabulary = vocabulary.filter(
        pc.is_in(vocabulary, pc.unique(pc.list_flatten(sets)))
    )
    overlaps = np.zeros((len(sets), len(other_sets)))
    for start in range(0, len(vocabulary), MEMBER_BATCH_SIZE):
        members = vocabulary[start : start + MEMBER_BATCH_SIZE]
        overlaps += (
            build_membership_matrix(sets, members, weights)
            @ build_membership_matrix(other_sets, members, other_weights).T
        )
    return overlaps


def build_membership_matrix(
    sets: pa.Array | pa.ChunkedArray, members: pa.Array, values: Weights
) -> np.ndarray:
    """A row for each set and a column for each of ``members``, holding the set's value for it or 0."""
    # Whatever is not among ``members`` gets position -1 and so lands in a spare last column.
    matrix = np.zeros((len(sets), len(members) + 1), values.dtype)
    matrix[_list_parent_indices(sets), find_indices(pc.list_flatten(sets), members)] = (
        values
    )
    return matrix[:, :-1]


def _list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """For each element of the flattened lists, the row that it came from."""
    return pc.list_parent_indices(lists).to_numpy()


def _split_into_chunks(rows: np.ndarray, width: int) -> list[np.ndarray]:
    step = max(SCORE_BATCH_SIZE // width, 1)
    return [rows[start : start + step] for start in range(0, len(rows), step)]
