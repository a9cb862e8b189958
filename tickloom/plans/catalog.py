"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    analytics,
    bars,
    ingestion,
    quality,
    service,
    sinks,
    storage,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (
            ingestion,
            storage,
            sinks,
            ticks,
            bars,
            service,
            quality,
            analytics,
            streams,
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
