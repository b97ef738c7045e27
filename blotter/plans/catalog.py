"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans import (
    classification,
    clustering,
    evaluation,
    features,
    ingestion,
    profiling,
    streams,
)

QUERY_MODULES = (
    ingestion,
    profiling,
    features,
    classification,
    evaluation,
    clustering,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
