"""Word-based language identification with character n-gram backoff.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", 2016.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import unique_column_name, sanitised_text
from waypost.llm.shipping import ship_library
from waypost.llm.words import (
    SLICE_BYTES,
    Words,
    split_on_non_letters,
    run_indices,
    run_starts,
    slice_by_bytes,
)
from waypost.scratch import Scratch

UNDETERMINED = "und"
# A feature's ``level`` is its n-gram length, or this sentinel for a whole word.
WORD_LEVEL = 0
MAX_LANGUAGES = 1_000
MAX_MODEL_ENTRIES = 4_000_000
# Score penalty for a missing feature, relative to the rarest retained feature.
MISSING_PENALTY = math.log(10)


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse lookup from each feature at one level to its per-language log frequency, relative to the floor."""

    features: pd.Index
    n_entries: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, entries: pd.DataFrame) -> FrequencyTable:
        """Build the table from rows of ``feature``, ``language`` and ``score``."""
        entries = entries.sort_values(["feature", "language"])
        features, n_entries = np.unique(entries.feature.to_numpy(), return_counts=True)
        return cls(
            pd.Index(features),
            n_entries,
            entries.language.to_numpy(),
            entries.score.to_numpy(np.float32),
        )

    def mean_scores(
        self, features: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean score of each word's known features per language, or zeros if it has none."""
        rows = self.features.get_indexer(features)
        word_indices = word_indices[rows >= 0]
        rows = rows[rows >= 0]
        entries = run_indices(run_starts(self.n_entries)[rows], self.n_entries[rows])
        flat_indices = (
            np.repeat(word_indices, self.n_entries[rows]) * shape[1]
            + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.scores[entries], math.prod(shape)
        ).reshape(shape)
        return (
            sums / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, and one frequency table per level in backoff order."""

    languages: tuple[str, ...]
    tables: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = split_on_non_letters(texts)
        n_words = np.bincount(words.owners, minlength=len(texts))
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            distinct, codes = words.distinct()
            totals = [
                np.bincount(words.owners, column[codes], len(texts))
                for column in self._word_scores(distinct).T
            ]
            # Words are not independent evidence, so confidence grows only with the square root of the word count.
            logits = np.column_stack(totals)[n_words > 0] / np.sqrt(
                n_words[n_words > 0, None]
            )
            lang_indices[n_words > 0] = logits.argmax(axis=1)
            scores[n_words > 0] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        """Score each word at the first backoff level where any language has one of its features."""
        scores = np.zeros((len(words.lengths), len(self.languages)))
        pending = np.arange(len(scores))
        for level, table in self.tables.items():
            level_scores = table.mean_scores(
                *_extract_features(words.take(pending), level),
                (len(pending), len(self.languages)),
            )
            scores[pending] = level_scores
            pending = pending[~level_scores.any(axis=1)]
        return scores


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 4, min_frequency: float = 2e-6
) -> LanguageModel:
    """Train a model from the word and character n-gram counts of all documents with a non-null ``lang``.

    Features are retained if their relative frequency within a language and level is at least ``min_frequency``,
    which caps each language at ``1 / min_frequency`` features per level regardless of corpus size. Raises
    ``ValueError`` if the model would still be too large to broadcast. Null texts and texts without letters
    contribute no features, and duplicate rows are counted each time.
    """
    ship_library(docs.sparkSession)
    levels = [WORD_LEVEL, *range(max_ngram_length, 0, -1)]
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitised_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_features(batches, levels),
        "lang string, level int, feature bigint, n bigint",
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("lang", "level", "feature").agg(
                F.sum("n").alias("n")
            )
        )
        totals, n_totals = scratch.keep_counted(
            counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
        )
        if n_totals > MAX_LANGUAGES * len(levels):
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        frequency = F.col("n") / F.col("total")
        score = F.log(frequency / min_frequency) + MISSING_PENALTY
        frequent = counts.join(F.broadcast(totals), ["lang", "level"]).where(
            frequency >= min_frequency
        )
        scored, n_entries = scratch.keep_counted(
            frequent.select("lang", "level", "feature", score.alias("score"))
        )
        if n_entries > MAX_MODEL_ENTRIES:
            raise ValueError(
                f"the model would have {n_entries} entries; raise min_frequency"
            )
        entries = scored.toArrow().to_pandas()
    entries["language"], languages = pd.factorize(entries.lang, sort=True)
    return LanguageModel(
        tuple(languages),
        {n: FrequencyTable.of(entries[entries.level == n]) for n in levels},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both computed solely from the full text.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has
    no languages. Ties are broken alphabetically, and a text in an unknown script scores one over the
    number of languages. Returns one row per input row, including duplicates, without a shuffle.
    Existing ``lang_pred`` and ``score`` columns are overwritten; other columns pass through.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is not ``und`` and scores at least ``min_score``."""
    pred_col = unique_column_name(docs, "prediction")
    is_confident = (F.col(pred_col)["lang_pred"] != UNDETERMINED) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs, model))
        .where(is_confident)
        .drop(pred_col)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_model.value.predict(chunk) for chunk in slice_by_bytes(texts)]
        )

    return predict(sanitised_text())


def _extract_features(words: Words, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features at ``level`` and the index of the word each one came from."""
    return (
        (words.hashes, np.arange(len(words.lengths)))
        if level == WORD_LEVEL
        else words.grams(level)
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], levels: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 4 * SLICE_BYTES
            ):
                distinct, codes = split_on_non_letters(texts).distinct()
                word_counts = np.bincount(codes)
                for level in levels:
                    features, word_indices = _extract_features(distinct, level)
                    feature_codes, features = pd.factorize(features)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(features)),
                            "level": np.full(len(features), level, np.int32),
                            "feature": features,
                            "n": np.bincount(
                                feature_codes, word_counts[word_indices]
                            ).astype(np.int64),
                        }
                    )
