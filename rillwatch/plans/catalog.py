"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillwatch.plans import (
    archive,
    enrichment,
    ingest,
    live,
    metrics,
    models,
    neighborhood,
    series,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        enrichment,
        neighborhood,
        archive,
        series,
        models,
        metrics,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def find_query(name: str) -> Query:
    """Return the query registered under ``name``, or raise ``ValueError`` if it is unknown."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name]
