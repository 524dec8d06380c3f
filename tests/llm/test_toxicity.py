"""Test the toxicity classifier on unseen documents. The insults are made-up words."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_text, read_sample_table
from tests.support import assert_same_rows, create_df
from waypost.llm.pu_learning import SparseExamples, fit_non_negative_pu, sigmoid
from waypost.llm.queries import is_held_out, read_corpus_table, toxicity_scores
from waypost.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ("grobnik", "Vazzock", "plonkix")


def make_document_text(doc_id: int) -> str:
    """Generate a document's text. Every fifth document contains two insults with random suffixes."""
    rng = Random(doc_id)
    insults = [
        rng.choice(INSULTS) + rng.choice(["", "s", "ery", "o"])
        for _ in range(2 * (doc_id % 5 == 0))
    ]
    return ", ".join([generate_text(rng, rng.randint(10, 80)), *insults])


def test_detects_unlabelled_toxic_documents(spark):
    corpus = create_documents_df(
        spark,
        [(n, make_document_text(n)) for n in range(900)]
        + [(0, make_document_text(0)), (None, "x"), (901, None)],
    )
    positive_ids = create_df(
        spark, [(n,) for n in (*range(0, 900, 20), 0, None, 5000)], "doc_id bigint"
    )
    model = train_toxicity_model(corpus, positive_ids, prior=0.2, max_examples=600)

    long_text = generate_text(Random(1), 100_000)
    expected = {make_document_text(n): n % 5 == 0 for n in range(800, 1200)}
    expected |= {
        None: False,
        "": False,
        long_text: False,
        f"{long_text} GROBNIKISH": True,
    }
    scored = score_toxicity(
        create_documents_df(spark, [(None, text) for text in expected] * 2), model
    ).collect()
    assert len(scored) == 2 * len(expected)
    assert len({(row.text, row.score) for row in scored}) == len(expected)
    assert {row.text: row.score >= 0.7 for row in scored} == expected


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # The insults are random letters, made up for the test.
    insults = ["".join(Random(n).choices(ascii_lowercase, k=9)) for n in range(600)]
    texts = [f"some {insult}" for insult in insults] * 8 + ["some kindness"] * 19_200
    corpus = create_documents_df(spark, enumerate(texts))
    model = train_toxicity_model(corpus, corpus.where("doc_id < 4800"), prior=0.2)
    assert (model.predict(pa.array(insults)) >= 0.7).sum() == len(insults)
    assert model.predict(pa.array(["some kindness"]))[0] < 0.3


def test_score_is_zero_without_positive_examples(spark):
    docs = create_documents_df(spark, [(1, "words")])
    model = train_toxicity_model(docs, docs.limit(0), prior=0.1)
    assert score_toxicity(docs, model).first().score == pytest.approx(0, abs=1e-9)


def test_negative_class_risk_stays_approximately_non_negative():
    # Each positive has unique features, so an unconstrained risk would converge to -prior.
    positives = SparseExamples.of(
        pa.array([list(range(9 * n, 9 * n + 9)) for n in range(20)])
    )
    unlabelled = SparseExamples.of(pa.array([[]] * 100, pa.list_(pa.int64())))
    weights, bias = fit_non_negative_pu(positives, unlabelled, 0.3, 180)
    positives_with_dropout = positives.thinned(np.random.default_rng(0))
    assert (
        sigmoid(bias)
        - 0.3 * sigmoid(positives_with_dropout.times(weights) + bias).mean()
        > -0.05
    )


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    scores = toxicity_scores(spark, small_dir)
    labelled = (
        scores.where("held_out")
        .toPandas()
        .merge(read_sample_table(small_dir, "labels"))
    )
    assert labelled.toxic[labelled.predicted == 1].mean() >= 0.9
    assert labelled.predicted[labelled.toxic == 1].mean() >= 0.6

    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, small_dir, "labels")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, tmp_path), scores)


def test_duplicate_rows_do_not_inflate_training_sample(spark, monkeypatch):
    sample_sizes = []

    def record_sample_sizes(positives, unlabelled, prior, n_features):
        sample_sizes.extend([positives.size, unlabelled.size])
        return [0.0] * n_features, 0.0

    monkeypatch.setattr("waypost.llm.toxicity.fit_non_negative_pu", record_sample_sizes)
    docs = spark.range(3_000).selectExpr(
        "if(id < 20, id, NULL) AS doc_id", "'one text for all' AS text"
    )
    train_toxicity_model(docs, docs.where("doc_id < 5"), prior=0.2)
    assert sample_sizes == [5, 21]
