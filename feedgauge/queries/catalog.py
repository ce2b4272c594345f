"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedgauge.queries import (
    collection,
    exploration,
    features,
    hashtags,
    insights,
    kpis,
    segments,
    storage,
    streams,
)

_QUERY_MODULES = (
    collection,
    storage,
    features,
    kpis,
    exploration,
    hashtags,
    insights,
    segments,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
