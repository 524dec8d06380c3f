"""Test the pipeline end to end, each stage on edge-case rows, and the queries on empty tables."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, simulate_executor_loss
from waypost import scratch
from waypost.llm import queries

FOOTER = "the footer of every site"
CLEAN_ROWS = [
    (n, generate_text(Random(n), 50, lang), lang, f"site {n % 12}")
    for n, lang in enumerate(list(SYLLABLES) * 32)
]
EDGE_CASE_ROWS = [
    CLEAN_ROWS[0],
    (200, None, "en", "site 1"),
    (201, "", "en", "site 2"),
    (None, generate_text(Random(202), 50), None, None),
    (203, generate_text(Random(203), 40_000), "en", "site 3"),
]
QUERIES = [
    queries.personal_data_report,
    queries.document_languages,
    queries.texts_without_boilerplate,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.near_duplicate_embeddings,
    queries.source_mixture,
    queries.document_token_counts,
    corpus_pipeline.run,
]


def test_applies_all_stages_despite_executor_loss_after_each_write(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, f"{text}\n{FOOTER}", lang, source) for n, text, lang, source in CLEAN_ROWS
    ]
    rows += [
        (300, "12 34", "en", "site 0"),
        (301, FOOTER, "en", "site 0"),
        (302, f"{CLEAN_ROWS[5][1]} é", "fr", "site 0"),
    ]
    rows += [(n, generate_text(Random(n), 50), "en", "hot") for n in range(1000, 1200)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    outputs = {}
    original_write = scratch.write_and_reread

    def write_with_executor_loss(df, path):
        outputs[path.rsplit("/", 1)[1]] = materialised = original_write(df, path)
        simulate_executor_loss(spark)
        return materialised

    for module in (scratch, corpus_pipeline):
        monkeypatch.setattr(module, "write_and_reread", write_with_executor_loss)
    pieces = corpus_pipeline.run(spark, str(tmp_path))

    ids_by_stage = [
        {row[0] for row in table}
        for table in (rows, *(outputs[n].collect() for n, _ in corpus_pipeline.STAGES))
    ]
    unidentified, emptied, duplicates, over_quota, unpacked = (
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    )
    assert (unidentified, emptied, duplicates, unpacked) == ({300}, {301}, {302}, set())
    assert len(over_quota) > 80 and min(over_quota) >= 1000
    assert (
        outputs["source_mixing"]
        .filter(f"contains(text, '{FOOTER}') OR n_chars != length(text)")
        .isEmpty()
    )
    assert pieces.filter("octet_length(ids) != 4 * length").isEmpty()


@pytest.mark.parametrize(
    ("stage", "n_dropped"),
    [(stage, n) for (_, stage), n in zip(corpus_pipeline.STAGES, (2, 0, 1, 0, 0))],
)
def test_each_stage_handles_edge_case_rows(spark, stage, n_dropped):
    docs = create_documents_df(spark, CLEAN_ROWS + EDGE_CASE_ROWS)
    result = stage(spark, docs, "unused")
    if stage is corpus_pipeline.pack_sequences:
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert result.count() == len(CLEAN_ROWS + EDGE_CASE_ROWS) - n_dropped


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name, schema in (
        ("documents", DOCUMENTS),
        ("embeddings", EMBEDDINGS),
        ("labels", "doc_id bigint, toxic int"),
    ):
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
