"""Job definitions. Each job takes a SparkSession and an input directory and returns a DataFrame.

A job writes intermediate tables to its workspace: the unused directory configured by
``spark.wordweir.workspace`` or, if that is unset, a new one under the session's shared directory.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "intake",
    "registry",
    "term_search",
    "alerting",
    "text_search",
    "query_activity",
    "benchmarking",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs by name. Every public function defined in ``_MODULES`` is a job."""
    modules = (import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
