"""Catalog of built-in queries, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.plans import (
    audit,
    estimates,
    history,
    loads,
    matching,
    predictions,
    receivables,
    reports,
    streams,
    uploads,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    loads,
    validation,
    uploads,
    history,
    receivables,
    audit,
    matching,
    streams,
    estimates,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
