"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from latecast.queries import (
    evaluation,
    ingestion,
    leakage,
    modelling,
    preparation,
    profiles,
    reports,
    streams,
    tables,
    text,
)

QUERY_MODULES = (
    ingestion,
    tables,
    profiles,
    reports,
    preparation,
    modelling,
    leakage,
    evaluation,
    text,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
