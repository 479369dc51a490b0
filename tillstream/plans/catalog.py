"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    baskets,
    counts,
    files,
    lines,
    loads,
    messages,
    predictions,
    reports,
    splits,
    streams,
)

QUERY_MODULES = (
    lines,
    splits,
    files,
    messages,
    counts,
    loads,
    streams,
    reports,
    baskets,
    predictions,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
