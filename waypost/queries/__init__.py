"""Named queries over a directory of the standard input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the written data. If a query can be expressed in SQL,
a ``<QUERY_NAME>_SQL`` constant holds the DuckDB reference query, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waypost.queries import (
    audience,
    catalogue,
    cleaning,
    clusters,
    loading,
    neighbours,
    serving,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    stages,
    loading,
    cleaning,
    catalogue,
    clusters,
    audience,
    neighbours,
    serving,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
