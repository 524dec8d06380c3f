"""Token counting with a persistent cache, so each text is encoded once per tokenizer version."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import sanitised_text
from waypost.llm.shipping import ship_library
from waypost.llm.tokenising import Vocabulary
from waypost.operators.joins import (
    broadcast_if_few_rows,
    join_skew_aware,
    prefilter_by_keys,
)
from waypost.scratch import Scratch
from waypost.sources.files import Folder
from waypost.workspace import pin

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the tokens in each full text, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached``.

    The cache maps SHA-256 text digests to token counts and is partitioned by tokenizer digest.
    Only distinct uncached texts are encoded, and their counts are appended. Entries are immutable, so an
    interrupted or retried append is safe: written entries are valid, and duplicates are merged on read.

    Texts are normalised before hashing and counting: null becomes the empty string (zero tokens),
    then ``normalise`` is applied if given. The output has one row per input row, with null and duplicate
    ids preserved. Other columns are not read.
    """
    spark = docs.sparkSession
    cache_path = f"{str(cache_dir).rstrip('/')}/tokenizer={vocabulary.digest()}"
    ship_library(spark)
    texts = docs.select(
        "doc_id",
        (normalise(sanitised_text()) if normalise else sanitised_text()).alias("text"),
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with Scratch(spark) as scratch:
        n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
        digests, n_docs = scratch.keep_counted(
            texts.select("doc_id", "digest", n_bytes)
        )
        cache = spark.read.schema(CACHE_SCHEMA).parquet(
            *([cache_path] if Folder(spark, cache_path).exists() else [])
        )
        hits = (
            prefilter_by_keys(cache, digests, n_docs, ["digest"])
            .groupBy("digest")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )
        is_miss = F.col("n_tokens").isNull()
        lookups, metrics = scratch.keep_measured(
            _select_representatives(digests).join(hits, "digest", "left"),
            n_distinct=F.count("*"),
            n_misses=F.count_if(is_miss),
            n_repeated=F.count_if(is_miss & F.col("is_repeated")),
        )
        counts = lookups.filter(~is_miss).select(
            "digest", "n_tokens", F.lit(True).alias("was_cached")
        )
        if metrics["n_misses"]:
            uncached = _get_distinct_uncached_texts(
                texts,
                lookups.filter(is_miss),
                metrics["n_misses"],
                metrics["n_repeated"],
            )
            new_counts = scratch.keep(
                uncached.mapInArrow(
                    lambda batches: _count_batch_tokens(batches, vocabulary),
                    CACHE_SCHEMA,
                )
            )
            new_counts.hint("rebalance").write.mode("append").parquet(cache_path)
            counts = counts.union(new_counts.withColumn("was_cached", F.lit(False)))
        doc_counts = join_skew_aware(
            digests, counts, "digest", source=digests, n_table=metrics["n_distinct"]
        )
        return pin(doc_counts.drop("digest"))


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "digest")


def _select_representatives(digests: DataFrame) -> DataFrame:
    """Select one representative row hash (``holder``) per ``digest`` and flag whether several rows share it."""
    row_counts = digests.groupBy("digest", _row_hash().alias("holder")).count()
    return row_counts.groupBy("digest").agg(
        F.min("holder").alias("holder"),
        (F.min_by("count", "holder") > 1).alias("is_repeated"),
    )


def _get_distinct_uncached_texts(
    texts: DataFrame, misses: DataFrame, n_misses: int, n_repeated: int
) -> DataFrame:
    """Return one ``digest`` and ``text`` row per cache miss, using a semi join to avoid grouping by text."""

    def fetch_texts(representatives: DataFrame, n_rows: int) -> DataFrame:
        row_hashes = broadcast_if_few_rows(representatives.select("holder"), n_rows)
        return texts.join(
            row_hashes, _row_hash() == F.col("holder"), "left_semi"
        ).select("digest", "text")

    unique_texts = fetch_texts(misses.filter("NOT is_repeated"), n_misses - n_repeated)
    return (
        unique_texts.union(
            fetch_texts(misses.filter("is_repeated"), n_repeated).distinct()
        )
        if n_repeated
        else unique_texts
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.concatenate(
            [counts for _, counts in vocabulary.encode(batch["text"])]
        )
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})
