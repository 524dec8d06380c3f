"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.llm.words import (
    hash_multipliers,
    run_indices,
    run_starts,
    splitmix64,
    slice_by_bytes,
    split_on_whitespace,
)


def shingle_set(text: Column, width: int) -> Column:
    """Return the hashes of the distinct ``width``-word shingles in a text.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields an empty set.
    """

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_build_shingle_sets(chunk, width) for chunk in slice_by_bytes(texts)]
        )

    # Prevent the optimiser from duplicating the UDF call in a filter, which would hash each text twice.
    return hash_shingles.asNondeterministic()(text)


def most_central_index(sets_col: str) -> Column:
    """Return the zero-based index of the set with the highest cosine similarity to the sum of all sets in the array.

    Ties and arrays of two sets resolve to the lowest index.
    """

    @F.arrow_udf("int")
    def find_central_indices(set_groups: pa.Array) -> pa.Array:
        return pa.array(
            (_most_central_index(group.values) for group in set_groups), pa.int32()
        )

    return find_central_indices(sets_col)


def _most_central_index(sets: pa.ListArray) -> int:
    if len(sets) <= 2:
        return 0
    _, inverse, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    sizes = sets.value_lengths().to_numpy()
    return int(
        np.argmax(
            np.add.reduceat(frequencies[inverse], run_starts(sizes)) / np.sqrt(sizes)
        )
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    words = split_on_whitespace(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    first_word_idx = run_indices(run_starts(n_words), counts)
    text_lengths = np.repeat(n_words, counts)
    padded = np.append(words.hashes, np.zeros(width, np.int64))
    hashes = splitmix64(
        sum(
            padded[first_word_idx + i] * factor * (i < text_lengths)
            for i, factor in enumerate(hash_multipliers(width))
        )
    )

    starts = run_starts(counts)
    for text_hashes in np.split(hashes, starts[1:]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[starts[counts > 0]] = True
    offsets = np.append(0, np.cumsum(is_first))[np.append(starts, len(hashes))]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[is_first])
