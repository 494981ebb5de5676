"""Built-in queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, an equivalent DuckDB
statement is defined next to it as ``NAME_SQL``, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.queries import (
    exploration,
    live,
    loading,
    modelling,
    preparation,
    recommendations,
    tuning,
    upkeep,
)

QUERY_MODULES = (
    loading,
    upkeep,
    preparation,
    exploration,
    modelling,
    tuning,
    recommendations,
    live,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
