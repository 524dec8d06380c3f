"""Joint estimation of place bias (quality) and user bias (leniency), each controlling for the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.factorisation import training_set
from waypost.operators.least_squares import DampedMean
from waypost.workspace import pin

PASSES = 10
DAMPING = 10


def fit_rating_biases(
    ratings: DataFrame, iterations: int = PASSES, damping: float = DAMPING
) -> DataFrame:
    """Fit damped user and place biases, returning ``side``, ``entity_id``, ``n_ratings`` and ``bias``.

    Each iteration refits the places and then the users, using the same data layout as the rating model.
    After that setup, only biases and partial sums for hot keys are shuffled, and neither goes through the driver.
    """
    with training_set(ratings) as training_data:
        biases = training_data.alternate(
            DampedMean(training_data.mean_rating, damping),
            F.array(F.lit(0.0)),
            iterations,
        )
        return pin(
            biases.select(
                "side", "entity_id", "n_ratings", F.col("vector")[0].alias("bias")
            )
        )
