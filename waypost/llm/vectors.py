"""Embedding validation and conversion to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def infer_embedding_dim(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid embeddings, or 1 if there are none. Ties go to the smaller one."""
    dim_counts = (
        embeddings.filter(is_valid_embedding())
        .groupBy(F.array_size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 1


def is_comparable(dim: int) -> Column:
    """Check that ``embedding`` is valid and has dimension ``dim``."""
    return is_valid_embedding() & (F.array_size("embedding") == dim)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is a non-zero vector with no null, NaN or infinite components."""
    # Spark orders NaN above infinity, so checking the min and max catches every non-finite component.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    has_no_null = F.sort_array("embedding")[0].isNotNull()
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return F.coalesce(
        F.when(is_finite & ((min_value != 0) | (max_value != 0)), has_no_null),
        F.lit(False),
    )
