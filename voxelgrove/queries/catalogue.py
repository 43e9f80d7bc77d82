"""Registry of the built-in queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.queries import (
    axons,
    patches,
    predictions,
    records,
    scans,
    scoring,
    training,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in (records, patches, training, scoring, predictions, scans, axons)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
