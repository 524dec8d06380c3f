"""A toxicity classifier trained on known toxic and unlabelled documents (PU learning), with no labelled negatives.

Based on Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import row_key, sanitised_text
from waypost.llm.pu_learning import SparseExamples, fit_non_negative_pu, sigmoid
from waypost.llm.shipping import ship_library
from waypost.llm.words import (
    SLICE_BYTES,
    split_on_non_letters,
    run_indices,
    run_starts,
    slice_by_bytes,
)
from waypost.operators.joins import broadcast_if_few_rows
from waypost.scratch import Scratch

# Lengths of the word prefixes used as additional features, so that unseen inflections are recognised.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for selecting a feature that is overrepresented in the toxic examples.
MIN_EVIDENCE = 8.0
NON_TOXIC_LOGIT = -30.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over binary features for hashed words and stems."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        return sigmoid(
            SparseExamples.of(_build_feature_lists(texts, self.features)).times(
                self.weights
            )
            + self.bias
        )


def train_toxicity_model(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, max_examples: int = 40_000
) -> ToxicityModel:
    """Train a model with the ``docs`` whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Feature selection uses counts over the whole corpus
    and keeps every feature that is significantly more frequent in the toxic examples, with no cap. The weights are
    then fitted on hash-based samples of toxic and unlabelled documents, each limited to about ``max_examples``.

    Null texts are treated as empty and null ids are never toxic. Rows with the same id and text count separately
    in feature selection but are deduplicated for fitting. With no toxic examples or a prior of 0, every score
    is effectively 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    ship_library(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        labels_and_count = scratch.keep_counted(
            toxic_ids.select("doc_id").distinct().withColumn("is_toxic", F.lit(True))
        )
        flagged_docs = (
            docs.select("doc_id", "text")
            .join(broadcast_if_few_rows(*labels_and_count), "doc_id", "left")
            .fillna(False)
        )
        n_docs, n_toxic = flagged_docs.agg(F.count("*"), F.count_if("is_toxic")).first()
        if not n_toxic or not prior:
            return ToxicityModel(
                pd.Index([], dtype=np.int64), np.zeros(0), NON_TOXIC_LOGIT
            )
        features = _select_significant_features(flagged_docs, n_toxic / n_docs)
        positives, unlabelled = _sample_examples(
            flagged_docs, features, max_examples / n_toxic, max_examples / n_docs
        )
    return ToxicityModel(
        features, *fit_non_negative_pu(positives, unlabelled, prior, len(features))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, where higher means the text as a whole is more likely to be toxic.

    Null and empty texts get the same low score as a text with no known features, and identical texts get identical
    scores. The output has one row per input row, including duplicates, and requires no shuffle. Other columns
    pass through, except that an existing ``score`` is replaced.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.predict(chunk) for chunk in slice_by_bytes(texts)])
        )

    return docs.withColumn("score", score(sanitised_text()))


def _extract_features(
    texts: pa.Array, feature_index: pd.Index | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the distinct (text, feature) pairs, sorted by text.

    Returns the pairs' text indices, their feature ids, and the feature hashes that those ids index into.
    """
    words = split_on_non_letters(texts)
    distinct, codes = words.distinct()
    word_indices = [
        np.flatnonzero(distinct.lengths >= length) for length in (0, *STEM_LENGTHS)
    ]
    stems = [
        ~distinct.take(indices, length).hashes
        for indices, length in zip(word_indices[1:], STEM_LENGTHS)
    ]
    hashes, word_indices = np.concatenate([distinct.hashes, *stems]), np.concatenate(
        word_indices
    )
    feature_ids, features = (
        pd.factorize(hashes)
        if feature_index is None
        else (feature_index.get_indexer(hashes), feature_index.to_numpy())
    )

    feature_ids, word_indices = (
        feature_ids[feature_ids >= 0],
        word_indices[feature_ids >= 0],
    )
    ids_by_word = feature_ids[np.argsort(word_indices, kind="stable")]
    counts_per_word = np.bincount(word_indices, minlength=len(distinct.lengths))
    occurrences = ids_by_word[
        run_indices(run_starts(counts_per_word)[codes], counts_per_word[codes])
    ]
    pairs = np.sort(np.repeat(words.owners, counts_per_word[codes]) << 32 | occurrences)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & (2**32 - 1), features


def _build_feature_lists(texts: pa.Array, feature_index: pd.Index) -> pa.ListArray:
    text_indices, feature_ids, _ = _extract_features(texts, feature_index)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_ids.astype(np.int32)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for texts in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
            text_indices, feature_ids, features = _extract_features(texts, None)
            n_toxic = np.bincount(
                feature_ids[is_toxic[text_indices]], minlength=len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "n_all": np.bincount(feature_ids),
                    "n_toxic": n_toxic,
                }
            )
            is_toxic = is_toxic[len(texts) :]


def _select_significant_features(
    flagged_docs: DataFrame, toxic_fraction: float
) -> pd.Index:
    """Select the features that are overrepresented in toxic examples, using a binomial likelihood-ratio test."""
    counts = (
        flagged_docs.select("is_toxic", sanitised_text().alias("text"))
        .mapInArrow(
            _count_document_frequencies, "feature bigint, n_all bigint, n_toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic"))
    )
    n_all, n_toxic = F.col("n_all"), F.col("n_toxic")
    observed_and_expected = [
        (n_toxic, n_all * toxic_fraction),
        (n_all - n_toxic, n_all * (1 - toxic_fraction)),
    ]
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0)
        for n, expected in observed_and_expected
    )
    significant = counts.where(
        (n_toxic > n_all * toxic_fraction) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return pd.Index(
        np.sort(significant.select("feature").toArrow()["feature"].to_numpy()),
        dtype=np.int64,
    )


def _sample_examples(
    flagged_docs: DataFrame,
    features: pd.Index,
    toxic_rate: float,
    unlabelled_rate: float,
) -> tuple[SparseExamples, SparseExamples]:
    """Sample positive and unlabelled examples at the given rates, in an order independent of partitioning."""

    @F.arrow_udf("array<int>")
    def extract_feature_ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_build_feature_lists(chunk, features) for chunk in slice_by_bytes(texts)]
        )

    sample_key = F.pmod(row_key(), F.lit(2**52)) / 2**52
    sample_flags = {
        "is_positive": F.col("is_toxic") & (sample_key < toxic_rate),
        "is_unlabelled": sample_key < unlabelled_rate,
    }
    sampled = flagged_docs.withColumns(sample_flags).where(
        "is_positive OR is_unlabelled"
    )
    rows = sampled.select(
        sample_key.alias("draw"),
        *sample_flags,
        extract_feature_ids(sanitised_text()).alias("features"),
    )
    # Deduplicate before collecting: duplicate rows share a sample key, so any number of them could be sampled.
    rows = rows.distinct().toArrow().sort_by("draw")
    return tuple(
        SparseExamples.of(rows.filter(rows[flag])["features"].combine_chunks())
        for flag in sample_flags
    )
