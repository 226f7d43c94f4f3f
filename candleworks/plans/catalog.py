"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans import (
    alerts,
    bars,
    feed,
    history,
    ingestion,
    loads,
    predictions,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are `(spark, tables)`, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            loads,
            alerts,
            bars,
            quality,
            history,
            feed,
            predictions,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
