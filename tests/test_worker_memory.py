"""Tests for Python worker memory usage during and after recommender tasks."""

from __future__ import annotations

import mmap
import os
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa

from waypost.operators import factorisation
from waypost.operators.tag_tree import TagTree


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def generate_pair_batches(n_pairs: int):
    for start in range(0, n_pairs, 10_000):
        other_ids = np.arange(start, start + 10_000)
        block_ids = np.zeros(10_000, np.int32)
        routing_columns = {
            "home": block_ids,
            "own": other_ids // 20,
            "other_home": block_ids,
            "is_summed_here": block_ids > 0,
        }
        rating_columns = {
            "n_ratings": np.ones_like(other_ids),
            "total": np.random.default_rng(start).uniform(1, 5, 10_000),
        }
        yield pa.record_batch(routing_columns | {"other": other_ids} | rating_columns)


def test_each_block_runs_in_separate_task_with_one_python_worker(spark):
    block_rdds = [
        spark.sparkContext.parallelize([(0, block)], 1).partitionBy(1)
        for block in range(3)
    ]
    worker_pids = factorisation._map_blocks(
        block_rdds, lambda records: ((block, os.getpid()) for _, block in records)
    )
    partitions = worker_pids.mapValues(lambda pid: pid == os.getpid()).glom().collect()
    assert list(filter(None, partitions)) == [[(block, True)] for block in range(3)]


def test_places_with_identical_tags_are_not_materialised_per_traveller():
    n_places, n_travellers = 50_000, 40
    tag_sets = pa.chunked_array([pa.array([["beach", "spa"]] * n_places)])
    rated_by_second_traveller = n_places + np.arange(25)

    tracemalloc.start()
    queries, items, scores = TagTree(tag_sets).best(
        np.ones((n_travellers, 2), np.int64), rated_by_second_traveller, 3
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < n_places * n_travellers * 4
    expected = [
        (query, item + 25 * (query == 1), 2)
        for query in range(n_travellers)
        for item in range(3)
    ]
    assert sorted(zip(queries, items, scores)) == expected


def test_tag_tree_memory_per_tag_is_bounded_for_distinct_tag_sets():
    tags = np.random.default_rng(1).random((20_000, 60)).argsort(axis=1)[:, :6]
    tag_sets = pa.chunked_array(
        [pa.array(chunk.astype(str).tolist()) for chunk in np.split(tags, 2)]
    )

    tracemalloc.start()
    tree = TagTree(tag_sets)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < tags.size * 100
    weights = np.array([[int(tag) for tag in tree.vocabulary.to_pylist()]])
    _, items, scores = tree.best(weights, np.zeros(0, np.int64), 5)
    assert (
        sorted(zip(-scores, items))
        == sorted(zip(-tags.sum(axis=1), range(len(tags))))[:5]
    )
