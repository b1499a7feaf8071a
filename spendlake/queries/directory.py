"""Discover named queries for the CLI."""

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from spendlake.queries import (
    audit,
    estimates,
    files,
    layers,
    quality,
    refreshes,
    requests,
    spending,
    streams,
)

QUERY_MODULES = (
    files,
    layers,
    refreshes,
    streams,
    requests,
    spending,
    audit,
    quality,
    estimates,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if getmodule(function) is module and not name.startswith("_")
    }
