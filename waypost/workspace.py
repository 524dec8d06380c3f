"""Helpers for intermediate results, which are checkpointed to shared storage to survive executor loss."""

from __future__ import annotations

import gc
import math
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="waypost-")
    if (
        checkpoint_dir is None
        or posixpath.normpath(urlsplit(shared_dir).path) not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to a reliable checkpoint and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, pin, dfs)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = pin(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, n_rows=F.count("*"))
    return checkpointed_df, metrics["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_unused(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, which Spark relies on to clean up unreferenced shuffle files."""
    gc.collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return the number of partitions needed to keep each within ``size_per_task``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    # Initialise the shared directory first, so the threads do not race to create their own.
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], arguments: Iterable[Any]
) -> list[Any]:
    """Apply a Spark action to each argument concurrently and return the results in order."""
    return run_concurrently(
        spark, *(partial(action, argument) for argument in arguments)
    )
