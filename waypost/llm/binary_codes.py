"""Binary quantisation of unit vectors (one bit per dimension), with an unbiased inner product estimator and error bound.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound", 2024.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The half-width of the confidence interval, in standard deviations of the estimate.
CONFIDENCE_WIDTH = 6.0
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser that encodes a vector as its sign bits after a fixed random rotation."""

    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, rng: np.random.Generator) -> Quantiser:
        """Create a quantiser with a uniformly sampled rotation."""
        q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        return cls((q * np.sign(np.diag(r))).astype(np.float32))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's packed code and correction factor (its cosine similarity to the code)."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(len(self.rotation))

    def estimate(
        self, codes: np.ndarray, correction_factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each encoded vector (rows) with each unit query vector (columns)."""
        signs = (
            np.unpackbits(codes, axis=1, count=len(self.rotation)) * np.float32(2) - 1
        )
        corrected = signs / (
            correction_factors[:, None] * math.sqrt(len(self.rotation))
        )
        return corrected @ (queries.astype(np.float32) @ self.rotation).T

    def least_estimate(
        self, correction_factors: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return the estimate's lower confidence bound per encoded vector, for queries with similarity >= ``min_cosine``.

        The error is the inner product of the code and query components that are orthogonal
        to the vector. The rotation randomises the angle between those components.
        """
        error_scale = min(
            1.0, CONFIDENCE_WIDTH / math.sqrt(max(len(self.rotation) - 1, 1))
        )
        orthogonal_norms = (
            np.sqrt(1 + ROUNDING_TOLERANCE - correction_factors**2) / correction_factors
        )
        return (
            min_cosine
            - orthogonal_norms * math.sqrt(1 - min_cosine**2) * error_scale
            - ROUNDING_TOLERANCE
        )
