"""Tests comparing executor-side numeric kernels with pure Python reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from waypost.operators import kernels
from waypost.operators.tag_tree import find_top_items_by_tag_weight

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
scores_with_ties = arrays(
    np.float32,
    array_shapes(min_dims=2, max_dims=2),
    elements=st.sampled_from([-np.inf, -1.0, 0.0, 2.0]),
)


@deterministic_settings
@given(scores_with_ties, st.integers(1, 9))
def test_top_k_columns_skips_ineligible_scores_and_breaks_ties_by_index(scores, k):
    for row, actual in zip(scores.tolist(), kernels.top_k_columns(scores, k).tolist()):
        eligible = sorted(
            (-score, column) for column, score in enumerate(row) if score > -np.inf
        )
        assert actual == ([column for _, column in eligible] + [-1] * k)[:k]


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4), st.sets(st.sampled_from([5, 6, 7, 2**40]), min_size=1)
        ),
        min_size=1,
    )
)
def test_partners_are_counted_per_slot_across_batches(slot_partners):
    rows = [
        {"slot": slot, "needed": slot % 3, "partners": list(partners)}
        for slot, partners in slot_partners
    ]
    actual = kernels.count_partners(
        pa.Table.from_batches(pa.Table.from_pylist(rows).to_batches(3))
    )
    expected = Counter(
        (slot, partner) for slot, partners in slot_partners for partner in partners
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (slot, partner, n)
        for (slot, partner), n in sorted(expected.items())
        if n >= slot % 3
    ]


def test_tag_weights_stay_exact_beyond_float32_precision_with_many_tags():
    tags = [f"tag-{n}" for n in range(2 * kernels.MEMBER_BATCH_SIZE + 1)]
    actual = find_top_k_tag_sets(
        [{tags[0]: 2**24, tags[-1]: 1, "unused": 7}],
        [tags, tags[1:], tags[1:-1]],
        set(),
        3,
    )
    assert actual == {(0, 0, 2**24 + 1), (0, 1, 1)}


def find_top_k_tag_sets(
    query_weights: list[dict], tag_sets: list, excluded: set[tuple[int, int]], k: int
) -> set[tuple]:
    query_rows = [
        {"query": n, "tags": list(weights), "weights": list(weights.values())}
        for n, weights in enumerate(query_weights)
    ]
    query_rows += [{"query": query, "item": item} for query, item in excluded]
    columns = {
        "query": pa.int64(),
        "item": pa.int64(),
        "tags": pa.list_(pa.string()),
        "weights": pa.list_(pa.int64()),
    }
    items = pa.table({"item": range(len(tag_sets)), "tags": list(map(list, tag_sets))})
    top_items = find_top_items_by_tag_weight(
        pa.Table.from_pylist(query_rows, pa.schema(columns)), items, k
    )
    return {tuple(row.values()) for row in top_items.to_pylist()}


@deterministic_settings
@given(
    st.lists(
        st.dictionaries(st.sampled_from("abcdefg"), st.integers(1, 3), min_size=1),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.sets(st.sampled_from("abcdef"), min_size=1), min_size=1, max_size=40),
    st.sets(st.tuples(st.integers(0, 4), st.integers(0, 12))),
    st.integers(1, 4),
)
def test_tag_tree_matches_brute_force_scoring(query_weights, tag_sets, excluded, k):
    expected = set()
    for query, weights in enumerate(query_weights):
        scored = sorted(
            (-sum(weights.get(tag, 0) for tag in tags), item)
            for item, tags in enumerate(tag_sets)
        )
        expected.update(
            [
                (query, item, -score)
                for score, item in scored
                if score and (query, item) not in excluded
            ][:k]
        )
    assert find_top_k_tag_sets(query_weights, tag_sets, excluded, k) == expected
