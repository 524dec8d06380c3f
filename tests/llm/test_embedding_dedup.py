"""Test embedding deduplication against brute-force cosine similarity, and the estimates used to prune pairs."""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from tests.llm.corpus import create_embeddings_df, compute_component_ids
from tests.support import assert_same_rows
from waypost.llm.binary_codes import Quantiser
from waypost.llm.embedding_dedup import find_near_duplicate_vectors

EMBEDDING_DIM = 20


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_edge_case_rows() -> list[tuple]:
    """Build clusters with cosine similarities around the threshold, a transitive chain, duplicates and invalid rows."""
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(size=EMBEDDING_DIM) + rng.normal(0, std, (60, EMBEDDING_DIM))
        for std in (0.01, 0.14, 0.2, 3)
    ]
    chain_vectors = [
        [math.cos(n / 6), math.sin(n / 6), *[0.0] * (EMBEDDING_DIM - 2)]
        for n in range(30)
    ]
    vectors = np.vstack(clusters).astype(np.float32).tolist()
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    rows += [
        (500 - n, np.float32(vector).tolist(), 7)
        for n, vector in enumerate(chain_vectors)
    ]
    rows += [(600 + n, vectors[70], 0) for n in range(40)] + [
        rows[200],
        (None, vectors[0], 0),
        (None, vectors[202], 3),
    ]
    rows += [
        (700, vectors[0], None),
        (701, vectors[0], None),
        (702, [2 * x for x in vectors[204]], 0),
    ]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * EMBEDDING_DIM,
        *([value, *vectors[0][1:]] for value in (None, math.nan, math.inf)),
    ]
    return rows + [(800 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]


def brute_force(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {}
    for row, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[row] = l2_normalise(values)
    block_keys = {
        row: (rows[row][2], len(values)) for row, values in unit_vectors.items()
    }
    edges = [
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if block_keys[i] == block_keys[j] and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(chain.from_iterable(edges))
    return [
        (
            vec_id,
            degrees[row],
            component_id,
            vec_id is not None and vec_id == component_id,
        )
        for row, (vec_id, component_id) in enumerate(
            zip(ids, compute_component_ids(ids, edges))
        )
    ]


def test_near_duplicates_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicate_vectors(create_embeddings_df(spark, make_edge_case_rows())),
        brute_force(make_edge_case_rows()),
    )


def test_matches_only_vectors_of_the_same_dimension(spark):
    rng, vectors = np.random.default_rng(4), []
    for dim in (1, 3, EMBEDDING_DIM, EMBEDDING_DIM, 65, 50_000):
        cluster = np.float32(
            rng.normal(size=dim) + rng.normal(0, 0.05, (3, dim))
        ).tolist()
        vectors += [*cluster, cluster[0], [-x for x in cluster[0]]]
    rows = [(int(n), vectors[n], 0) for n in rng.permutation(len(vectors))]
    expected = brute_force(rows)
    assert sum(degree == 3 for _, degree, *_ in expected) == 24
    assert_same_rows(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)), expected
    )


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(1)
    pair = l2_normalise(np.eye(32)[:1] + [[0], [0.2]])
    quantisers = [Quantiser.random(32, rng) for _ in range(1000)]
    estimates = [
        quantiser.estimate(*quantiser.encode(pair[:1]), pair[1:])
        for quantiser in quantisers
    ]
    assert np.mean(estimates) == pytest.approx(pair[0] @ pair[1], abs=0.01)


def test_lower_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(2)
    vectors, noise = l2_normalise(rng.normal(size=(2, 500, 64)))
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    quantiser = Quantiser.random(64, rng)
    codes, factors = quantiser.encode(vectors)
    estimates = quantiser.estimate(
        codes, factors, 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    )
    assert codes.shape == (500, 8)
    assert np.array_equal(
        estimates >= quantiser.least_estimate(factors, 0.98)[:, None],
        np.eye(500, dtype=bool),
    )
