"""Test nearest-neighbour graph construction and search against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import create_embeddings_df, read_sample_table
from tests.support import assert_same_rows, create_df, settings
from waypost.llm import graph_search, neighbour_graph
from waypost.llm.graph_search import (
    measure_recall,
    search_graph,
    search_with_min_recall,
)
from waypost.llm.neighbour_graph import build_neighbour_graph
from waypost.llm.queries import nearest_vectors


def brute_force(
    vectors: dict[int, list[float]], queries: dict[int, list[float]], k: int = 10
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        ranked = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_query_returns_nearest_neighbours_with_exact_distances(spark, tiny_dir):
    table = read_sample_table(tiny_dir, "embeddings")
    vectors = {
        vec_id: vector.tolist() for vec_id, vector in zip(table.vec_id, table.embedding)
    }
    actual = nearest_vectors(spark, tiny_dir).collect()
    expected = brute_force(
        vectors,
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0},
    )
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9
    assert [row.score for row in actual] == pytest.approx(
        [math.dist(vectors[q], vectors[v]) for q, _, v, _ in actual]
    )


def test_nn_descent_refines_poor_initial_graph_for_out_of_sample_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "RANDOM_CIRCLE_SIZE", 12)
    points = np.random.default_rng(1).normal(size=(1540, 6)).astype(np.float32).tolist()
    vectors = dict(enumerate(points[:1500]))
    queries = dict(enumerate(points[1500:], start=5000))
    # Small Arrow batches split the candidate groups, forcing tasks to reassemble them.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        graph = build_neighbour_graph(
            create_embeddings_df(spark, vectors.items()), degree=12, iterations=4
        )
    edges = graph.nodes.selectExpr(
        "node - 1", "0", "explode(transform(neighbours, node -> node - 1))"
    ).collect()
    assert (
        recall(edges, brute_force(vectors, {n: vectors[n] for n in range(100)})) >= 0.9
    )
    actual = search_graph(
        graph, create_embeddings_df(spark, queries.items()), beam_width=20
    ).collect()
    assert recall(actual, brute_force(vectors, queries)) >= 0.9


def test_beam_width_increases_until_min_recall_is_reached(spark, caplog):
    points = np.random.default_rng(3).normal(size=(430, 40)).astype(np.float32).tolist()
    vectors = dict(enumerate(points[:400]))
    queries = dict(enumerate(points[400:], start=5000))
    graph = build_neighbour_graph(
        create_embeddings_df(spark, vectors.items()), degree=10, iterations=1
    )
    with caplog.at_level("INFO", logger="waypost"):
        actual = search_with_min_recall(
            graph, create_embeddings_df(spark, queries.items()), beam_width=11
        ).collect()
    assert "a beam of 22" in caplog.text
    assert recall(actual, brute_force(vectors, queries)) >= 0.92


def test_large_query_set_is_searched_once_with_beam_width_tuned_on_sample(
    spark, monkeypatch
):
    points = np.random.default_rng(3).normal(size=(430, 40)).astype(np.float32).tolist()
    graph = build_neighbour_graph(
        create_embeddings_df(spark, enumerate(points[:400])), degree=10, iterations=1
    )
    queries = create_embeddings_df(spark, enumerate(points[400:], start=5000))
    search_calls = []

    def spy_search_graph(graph, query_batch, k, beam_width, max_hops):
        search_calls.append((query_batch.count(), beam_width))
        return search_graph(
            graph,
            query_batch,
            k,
            beam_width,
            max_hops=1 if len(search_calls) == 1 else 3,
        )

    monkeypatch.setattr(graph_search, "search_graph", spy_search_graph)
    monkeypatch.setattr(graph_search, "AUDITED_QUERIES", 5)
    monkeypatch.setattr(graph_search, "REHEARSE_FROM", 20)
    monkeypatch.setattr(graph_search, "NODES_PER_SHARD", 60)
    actual = search_with_min_recall(graph, queries)
    assert search_calls == [(5, 200), (5, 400), (30, 400)]
    assert_same_rows(
        actual,
        brute_force(
            dict(enumerate(points[:400])), dict(enumerate(points[400:], start=5000))
        ),
    )


def test_handles_ties_duplicates_and_invalid_rows(spark):
    vectors = {n: [float(n % 5 + 1), float(n // 5)] for n in range(25)} | {
        n: [3.0, 2.0] for n in range(100, 400)
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings = create_embeddings_df(
        spark,
        [
            *vectors.items(),
            (3, vectors[3]),
            (None, [1.0, 0.5]),
            *enumerate(invalid, start=50),
        ],
    )
    assert_same_rows(
        search_graph(build_neighbour_graph(embeddings), embeddings),
        brute_force(vectors, vectors),
    )


@pytest.mark.parametrize("n_vectors", [1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_vectors):
    vectors = {n: [1.0, float(n)] for n in range(n_vectors)}
    embeddings = create_embeddings_df(spark, vectors.items())
    assert_same_rows(
        search_graph(build_neighbour_graph(embeddings), embeddings),
        brute_force(vectors, vectors),
    )


def test_recall_is_measured_against_an_exact_search(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "NODES_PER_AUDIT_PART", 16)
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(60, 4)).astype(np.float32).tolist()
        )
    )
    top_seven = create_df(
        spark,
        brute_force(vectors, vectors, 7),
        "query_id bigint, rank int, vec_id bigint",
    )
    embeddings = create_embeddings_df(spark, [*vectors.items(), (70, None)])
    assert measure_recall(
        build_neighbour_graph(embeddings), embeddings, top_seven
    ) == pytest.approx(0.7)
