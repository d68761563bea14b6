"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.queries import (
    evaluation,
    ingestion,
    label_checks,
    preprocessing,
    sampling,
    serving,
    streams,
    tracking,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    preprocessing,
    sampling,
    label_checks,
    training,
    evaluation,
    tracking,
    serving,
    streams,
)


def build_catalog() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
