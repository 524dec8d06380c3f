"""Column expressions for scalar and vector arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check that a column is not null, infinite or NaN. Uses two comparisons to allow predicate pushdown."""
    return (F.col(col_name) > float("-inf")) & (F.col(col_name) < float("inf"))


def two_decimals(value: Column | str) -> Column:
    """Format a number with two decimal places and no thousands separator, rounding half away from zero."""
    return F.format_string("%.2f", F.round(value, 2))


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns, unrolled so that it stays in whole-stage codegen."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size))
    )


def norm(vector: str) -> Column:
    """Return the L2 norm of an array column."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")
