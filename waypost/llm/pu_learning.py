"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEARNING_RATE = 0.1
# L1 penalty: each unit of weight costs as much as misclassifying this many positive examples.
SPARSITY = 0.15
# Feature dropout prevents co-adaptation, so each informative feature is predictive on its own.
DROPOUT = 0.4


@dataclass(frozen=True)
class SparseExamples:
    """A sparse binary feature matrix with ``size`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    size: int

    @classmethod
    def of(cls, feature_indices: pa.ListArray) -> SparseExamples:
        """Build the matrix from each row's list of non-zero column indices."""
        rows = np.repeat(
            np.arange(len(feature_indices)), feature_indices.value_lengths().to_numpy()
        )
        return cls(
            rows,
            feature_indices.flatten().to_numpy().astype(np.int64),
            len(feature_indices),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, weights[self.columns], self.size)

    def thinned(self, rng: np.random.Generator) -> SparseExamples:
        """Return a copy with each non-zero entry dropped with probability ``DROPOUT``."""
        keep_mask = rng.random(len(self.rows)) >= DROPOUT
        return SparseExamples(self.rows[keep_mask], self.columns[keep_mask], self.size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_non_negative_pu(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    n_features: int,
    steps: int = 300,
    seed: int = 42,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise ``prior * R(P as +) + max(0, R(U as -) - prior * R(P as -))``.

    The risks use the sigmoid loss. The difference estimates the risk on the negative class, which has no
    labelled examples. It can fall below zero only through overfitting, in which case a gradient ascent step
    is taken on it. Optimised with Adam. Feature weights are constrained to be non-negative.
    """
    rng = np.random.default_rng(seed)
    parameters, first_moment, second_moment = np.zeros((3, n_features + 1))
    l1_penalty = np.append(
        np.full(n_features, SPARSITY * prior / max(positives.size, 1)), 0
    )
    for step in range(1, steps + 1):
        risk_p, grad_p = _negative_risk_and_gradient(positives.thinned(rng), parameters)
        risk_u, grad_u = _negative_risk_and_gradient(
            unlabelled.thinned(rng), parameters
        )
        negative_risk = risk_u - prior * risk_p
        negative_risk_grad = grad_u - prior * grad_p
        # An example's losses as a positive and as a negative sum to one, so their gradients have opposite signs.
        gradient = l1_penalty + (
            negative_risk_grad - prior * grad_p
            if negative_risk >= 0
            else -negative_risk_grad
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _negative_risk_and_gradient(
    examples: SparseExamples, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss of labelling the examples negative, and its gradient (weights first, bias last)."""
    losses = sigmoid(examples.times(parameters) + parameters[-1])
    logit_grads = losses * (1 - losses)
    gradient = np.append(
        np.bincount(examples.columns, logit_grads[examples.rows], len(parameters) - 1),
        logit_grads.sum(),
    )
    return losses.sum() / max(examples.size, 1), gradient / max(examples.size, 1)
