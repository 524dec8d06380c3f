"""Vectorised tokenisation of text batches with NumPy, avoiding per-word Python loops."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waypost.llm.worker_memory import release_unused

SLICE_BYTES = 2**20
# Per-row overhead added to the text size. It caps the number of rows in a slice of short texts.
ROW_BYTES = 512


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about ``target_bytes`` each, to keep working memory independent of batch size."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)
    if len(boundaries):
        release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> 31)).view(np.int64)


def hash_multipliers(n: int) -> np.ndarray:
    """Return ``n`` deterministic odd multipliers, one per position, for hashing a sequence as a weighted sum."""
    return splitmix64(np.arange(n)) | 1


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` of all runs."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class Words:
    """Words in input order, stored as concatenated symbols, word lengths and source text indices (``owners``)."""

    symbols: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        positions = run_indices(np.zeros_like(self.lengths), self.lengths)
        terms = hash_multipliers(self.lengths.max(initial=0))[positions]
        terms *= self.symbols
        return splitmix64(
            np.add.reduceat(terms, run_starts(self.lengths)) + self.lengths
        )

    def take(self, selection: np.ndarray, max_length: int | None = None) -> Words:
        """Return the selected words, optionally truncated to ``max_length`` symbols."""
        lengths = (
            self.lengths[selection]
            if max_length is None
            else np.minimum(self.lengths[selection], max_length)
        )
        return Words(
            self.symbols[run_indices(run_starts(self.lengths)[selection], lengths)],
            lengths,
            self.owners[selection],
        )

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = pa.array(self.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = np.arange(len(codes))
        return self.take(distinct_indices), codes

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol n-gram hashes and their word indices. For ``n > 1``, words get one pad symbol at each end."""
        padding = int(n > 1)
        padded_lengths = self.lengths + 2 * padding
        padded = np.zeros(padded_lengths.sum(), np.int64)
        padded[run_indices(run_starts(padded_lengths) + padding, self.lengths)] = (
            self.symbols
        )
        ngram_counts = np.maximum(padded_lengths - n + 1, 0)
        ngram_starts = run_indices(run_starts(padded_lengths), ngram_counts)
        hashes = sum(
            padded[ngram_starts + offset] * multiplier
            for offset, multiplier in enumerate(hash_multipliers(n))
        )
        return hashes, np.repeat(np.arange(len(ngram_counts)), ngram_counts)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, using bytes as symbols and lowercasing only A-Z."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    symbols = np.frombuffer(b" ".join(encoded).lower(), np.uint8)
    return _split(
        symbols,
        (symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D)),
        list(map(len, encoded)),
    )


def split_on_non_letters(texts: pa.Array) -> Words:
    """Tokenise into runs of Unicode letters, using lowercase code points as symbols."""
    decoded = texts.to_pylist()
    symbols = _build_lowercase_table()[
        np.frombuffer(" ".join(decoded).encode("utf-32-le"), np.uint32)
    ]
    return _split(symbols, symbols != 0, list(map(len, decoded)))


def _split(
    symbols: np.ndarray, word_mask: np.ndarray, text_lengths: list[int]
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    text_ends = np.cumsum(np.array(text_lengths, np.int64) + 1)
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return Words(
        symbols[word_mask],
        ends - starts,
        np.repeat(np.arange(len(word_counts)), word_counts),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table
