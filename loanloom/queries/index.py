"""Index of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.queries import (
    audits,
    deliveries,
    evaluation,
    explanations,
    features,
    preprocessing,
    requests,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    deliveries,
    audits,
    features,
    preprocessing,
    training,
    evaluation,
    explanations,
    requests,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
