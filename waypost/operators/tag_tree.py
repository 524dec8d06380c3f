"""Top-k search for places by a traveller's tag weights, using branch and bound on a prefix tree of tag sets.

A branch is pruned once the traveller's highest remaining tag weights cannot raise it to their
k-th best score, so few sets are scored regardless of district size. Like ``kernels``, this module
is pickled by value and shipped to the executors with each task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from waypost.operators.kernels import build_membership_matrix, find_indices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOUND_BATCH_SIZE = 2**18


class TagTree:
    """Prefix tree of item tag sets. Node 0 is the empty set, and each child adds a more frequent tag."""

    def __init__(self, tag_sets: pa.ChunkedArray):
        tag_counts = pc.value_counts(pc.list_flatten(tag_sets)).sort(
            "ascending", by="counts"
        )
        self.vocabulary = tag_counts.field("values")
        self.n_items = len(tag_sets)
        sizes = pc.list_value_length(tag_sets).to_numpy().astype(np.int64)
        n_tags = len(self.vocabulary)
        starts = np.cumsum(sizes) - sizes
        offsets = np.repeat(np.arange(len(tag_sets)) * n_tags, sizes)
        paths = (
            np.sort(offsets + find_indices(pc.list_flatten(tag_sets), self.vocabulary))
            - offsets
        )

        # Insert all items one level at a time. Each level stores the parent, tag, height and first item of its nodes.
        levels = [([-1], [-1], [sizes.max(initial=0)], [0])]
        item_nodes = np.zeros(len(tag_sets), np.int64)
        n_nodes = 1
        for depth in range(sizes.max(initial=0)):
            items = np.flatnonzero(sizes > depth)
            edge_keys = item_nodes[items] * n_tags + paths[starts[items] + depth]
            unique_edges, first_indices, nodes = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            heights = np.zeros(len(unique_edges), np.int64)
            np.maximum.at(heights, nodes, sizes[items] - depth - 1)
            levels.append(
                (*np.divmod(unique_edges, n_tags), heights, items[first_indices])
            )
            item_nodes[items], n_nodes = n_nodes + nodes, n_nodes + len(unique_edges)
        parents, self._tags, self._heights, self._first_items = map(
            np.concatenate, zip(*levels)
        )
        del levels
        self._children = _PostingLists(parents, n_nodes)
        self._holders = _PostingLists(item_nodes, n_nodes)

    def queries_at_once(self) -> int:
        """Return the query batch size that keeps the upper bounds within a few megabytes."""
        return max(
            1, BOUND_BATCH_SIZE // ((len(self.vocabulary) + 1) * (self._heights[0] + 1))
        )

    def best(
        self, weights: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, item and score arrays for each query's top ``k`` items with a positive score.

        ``weights`` has one row of integers per query, and ``excluded`` encodes pairs as ``query * n_items + item``.
        An initial beam search sets the pruning thresholds for the exact search. Ties go to the lower item index.
        """
        thresholds = np.ones(len(weights), np.int64)
        max_items_per_set = k + np.bincount(
            excluded[excluded >= 0] // self.n_items, minlength=len(weights)
        )
        for beam_width in (k, None):
            queries, items, scores = self.reach(
                weights, thresholds, beam_width, max_items_per_set
            )
            sort_keys = self._merit(scores, items)
            eligible = np.flatnonzero(
                (sort_keys >= thresholds[queries])
                & ~np.isin(queries * self.n_items + items, excluded)
            )
            ranks = _rank_within_query(queries[eligible], sort_keys[eligible])
            kth = eligible[ranks == k - 1]
            top_k = eligible[ranks < k]
            thresholds[queries[kth]] = sort_keys[kth]
        return queries[top_k], items[top_k], scores[top_k]

    def reach(
        self,
        weights: np.ndarray,
        thresholds: np.ndarray,
        beam_width: int | None,
        max_items_per_set: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return query, item and score arrays from the branches whose upper bound meets the query's threshold.

        If ``beam_width`` is set, each query keeps only that many top branches per level. Items with identical tags
        tie, so a query needs only the first ``max_items_per_set`` of them: k plus its number of exclusions.
        """
        # max_gains[h, q, t] is the maximum score that h tags from index t onwards can add for query q.
        max_gains = np.zeros(
            (self._heights[0], len(weights), weights.shape[1] + 1), np.int64
        )
        for prev_gains, next_gains in zip(max_gains, max_gains[1:]):
            next_gains[:, -2::-1] = np.maximum.accumulate(
                (weights + prev_gains[:, 1:])[:, ::-1], axis=1
            )

        queries, results = np.arange(len(weights)), []
        nodes, scores = np.zeros((2, len(weights)), np.int64)
        while len(nodes):
            parents, nodes = self._children.of(nodes)
            queries = queries[parents]
            tags = self._tags[nodes]
            scores = scores[parents] + weights[queries, tags]
            upper_bounds = self._merit(
                scores + max_gains[self._heights[nodes], queries, tags + 1],
                self._first_items[nodes],
            )
            active = np.flatnonzero(upper_bounds >= thresholds[queries])
            if beam_width:
                active = active[
                    _rank_within_query(queries[active], upper_bounds[active])
                    < beam_width
                ]
            queries = queries[active]
            nodes = nodes[active]
            scores = scores[active]
            eligible = np.flatnonzero(
                self._merit(scores, self._first_items[nodes]) >= thresholds[queries]
            )
            node_positions, items = self._holders.of(
                nodes[eligible], max_items_per_set[queries[eligible]]
            )
            results.append(
                (
                    queries[eligible[node_positions]],
                    items,
                    scores[eligible[node_positions]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _merit(self, scores: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return a sort key that ranks by score, then by lower item index, and is positive if the score is."""
        return scores * self.n_items - items


def find_top_items_by_tag_weight(
    query_table: pa.Table, item_table: pa.Table, k: int
) -> pa.Table:
    """Return ``query``, ``item`` and ``score`` for each query's top ``k`` items in a tile by total tag weight.

    Rows of ``query_table`` with a non-null ``item`` are excluded pairs rather than queries.
    """
    excluded = query_table.filter(query_table["item"].is_valid())
    queries = query_table.filter(query_table["item"].is_null())
    items = item_table.sort_by("item")
    results = [
        pa.table(
            {
                "query": queries["query"][:0],
                "item": items["item"][:0],
                "score": np.zeros(0),
            }
        )
    ]
    if len(items) and len(queries):
        tree = TagTree(items["tags"])
        excluded_items = find_indices(excluded["item"], items["item"])
        for batch in queries.to_batches(tree.queries_at_once()):
            weights = build_membership_matrix(
                batch["tags"],
                tree.vocabulary,
                pc.list_flatten(batch["weights"]).to_numpy(),
            )
            excluded_pairs = (
                find_indices(excluded["query"], batch["query"]).astype(np.int64)
                * len(items)
                + excluded_items
            )
            query_indices, item_indices, scores = tree.best(
                weights, excluded_pairs[excluded_items >= 0], k
            )
            columns = [
                batch["query"].take(query_indices),
                items["item"].take(item_indices),
                scores.astype(np.float64),
            ]
            results.append(pa.table(columns, names=["query", "item", "score"]))
    return pa.concat_tables(results)


class _PostingLists:
    """Inverted index from each node to its ascending positions in ``node_ids``, stored contiguously."""

    def __init__(self, node_ids: np.ndarray, n_nodes: int):
        self._sizes = np.bincount(node_ids[node_ids >= 0], minlength=n_nodes)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._values = np.argsort(node_ids, kind="stable")[
            np.count_nonzero(node_ids < 0) :
        ]

    def of(
        self, nodes: np.ndarray, limits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of ``nodes`` as (position in ``nodes``, value) arrays, capped per node by ``limits`` if given."""
        sizes = (
            self._sizes[nodes]
            if limits is None
            else np.minimum(self._sizes[nodes], limits)
        )
        node_positions = np.repeat(np.arange(len(nodes)), sizes)
        offsets = self._starts[nodes] + sizes - np.cumsum(sizes)
        return (
            node_positions,
            self._values[offsets[node_positions] + np.arange(len(node_positions))],
        )


def _rank_within_query(queries: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based rank within its query, by descending sort key."""
    order = np.lexsort((-sort_keys, queries))
    ranks = np.empty(len(queries), np.int64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(
        queries[order], queries[order]
    )
    return ranks
