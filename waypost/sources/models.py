"""Rating model persistence: latent factors keyed by their original ids, plus the training hyperparameters."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.operators.factorisation import FACTORS_SCHEMA, ModelSettings, RatingModel
from waypost.schemas import DOUBLE, INT, LONG, struct_of
from waypost.sources.store import VersionedTable

HYPERPARAMETERS_SCHEMA = struct_of(
    n_factors=INT, iterations=INT, regularisation=DOUBLE, seed=LONG
)


class ModelStore(VersionedTable):
    """Versioned storage for a rating model.

    Hyperparameters are constant columns: Parquet stores them once, and they commit atomically with the factors.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, StructType([*FACTORS_SCHEMA, *HYPERPARAMETERS_SCHEMA])
        )

    def save(self, model: RatingModel, label: str = "") -> None:
        """Replace the saved model."""
        settings_cols = {
            name: F.lit(value).cast(HYPERPARAMETERS_SCHEMA[name].dataType)
            for name, value in asdict(model.settings).items()
        }
        self.replace(model.factors.withColumns(settings_cols), label)

    def load(self) -> RatingModel:
        """Load the saved model. Its factors are read lazily."""
        model_df = self.read()
        settings_row = model_df.select(*HYPERPARAMETERS_SCHEMA.names).first()
        settings = (
            ModelSettings(**settings_row.asDict()) if settings_row else ModelSettings()
        )
        return RatingModel(model_df.select(*FACTORS_SCHEMA.names), settings)
