"""Hilbert curve sort keys that place similar documents close together.

Each document's hashed vector is reduced to a short sketch by random projection. The top principal
components of the corpus's sketches form the axes of the curve. All sums are over integer values,
so the keys do not depend on how the documents are batched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from waypost.llm.words import splitmix64

HASHED_DIMENSIONS = 1024
SKETCH_LENGTH = 64
KEY_BITS = 60
# Fixed-point scale factors: one for sketch coordinates (roughly standard normal), one for other fractional values.
SKETCH_STEPS = 32
FINE_STEPS = 2**12


def sketch_documents(
    token_ids: np.ndarray, counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return one int8 sketch per document, given the concatenated ``token_ids`` and per-document token ``counts``.

    The projected vector holds the square roots of the document's hashed token counts, normalised to unit length.
    """
    buckets = splitmix64(np.arange(token_ids.max(initial=0) + 1)) % HASHED_DIMENSIONS
    flat_indices = (
        np.repeat(np.arange(len(counts)) * HASHED_DIMENSIONS, counts)
        + buckets[token_ids]
    )
    hashed_counts = np.bincount(
        flat_indices, minlength=len(counts) * HASHED_DIMENSIONS
    ).reshape(-1, HASHED_DIMENSIONS)
    vectors = np.rint(
        np.sqrt(hashed_counts / np.maximum(counts, 1)[:, None]) * FINE_STEPS
    )
    projection = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (HASHED_DIMENSIONS, SKETCH_LENGTH)
    )
    return (
        np.rint(vectors @ projection * (SKETCH_STEPS / FINE_STEPS))
        .clip(-127, 127)
        .astype(np.int8)
    )


def sketch_moments(sketches: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the sketches with a column of ones appended. Results are additive across batches."""
    augmented = np.column_stack([sketches, np.ones(len(sketches))])
    return (augmented.T @ augmented).astype(np.int64)


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve over the sketches' principal ``axes``. ``spread`` is the first axis's standard deviation."""

    centre: np.ndarray
    axes: np.ndarray
    spread: float

    @classmethod
    def fitted_to(cls, moments: np.ndarray, dimensions: int) -> Curve:
        """Fit a curve by PCA on the summed ``sketch_moments`` of all documents."""
        means = moments / max(moments[-1, -1], 1)
        centre = means[-1, :-1]
        variances, axes = np.linalg.eigh(means[:-1, :-1] - np.outer(centre, centre))
        spread = max(variances[-1], 1) ** 0.5 * FINE_STEPS
        return cls(
            np.rint(centre), np.rint(axes[:, ::-1][:, :dimensions] * FINE_STEPS), spread
        )

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each sketch."""
        bits = min(KEY_BITS // self.axes.shape[1], 30)
        deviations = (sketches - self.centre) @ self.axes / self.spread
        # Map the centre to 1/3 of each axis, never a cell boundary, so low-variance axes cause no coarse-level splits.
        return hilbert_keys(
            ((2**bits - 1) / (1 + 2 * np.exp(-deviations.T.clip(-40)))).astype(
                np.int64
            ),
            bits,
        )


def hilbert_keys(axes: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell. ``axes`` has one row of ``bits``-bit coordinates per dimension.

    Based on Skilling, "Programming the Hilbert curve", 2004: undo the reflections and rotations from the
    coarsest level down, interleave the bits, and decode the result as a Gray code.
    """
    axes = axes.copy()
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            keys = (keys << 1) | (level_bit ^ (keys & 1))
            swap_mask = (axes[0] ^ axis) & low_mask & (level_bit - 1)
            axes[0] ^= swap_mask | (low_mask * level_bit)
            axis ^= swap_mask
    return keys
