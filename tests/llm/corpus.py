"""Helpers for small synthetic corpora, with edge-case rows and columns that every operator must handle."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "spans score lang_pred prediction row LOST lines n_lines n_removed key rank position count size group set_id "
    "shingles component_id kept digest n_tokens is_toxic stream number slot block start length node point a.b"
).split()

SYLLABLES = {
    "en": "th ing er wh ly ed ou sh nd ble".split(),
    "de": "sch ung ein ber keit ü ä tz pf ß".split(),
    "fr": "eau é è oi ment elle aux ç que ê".split(),
}


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from ``(id, text[, lang, source])`` rows, in three partitions and with conflicting columns."""
    docs = create_df(spark, rows, DOCUMENTS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return with_conflicting_columns(docs.coalesce(3))


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, EMBEDDINGS).coalesce(3))


def read_sample_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[Hashable, Hashable]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]
