"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries import (
    archive,
    estimates,
    logs,
    predictions,
    products,
    quality,
    referrers,
    rollups,
    streams,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    logs,
    quality,
    rollups,
    products,
    visitors,
    referrers,
    archive,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
