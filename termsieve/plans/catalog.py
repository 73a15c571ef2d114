"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termsieve.plans import (
    contrasts,
    counts,
    dictionary,
    estimates,
    feed,
    models,
    saved_runs,
    selection,
    stopwords,
)

_MODULES = (
    counts,
    selection,
    contrasts,
    stopwords,
    dictionary,
    estimates,
    models,
    feed,
    saved_runs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
