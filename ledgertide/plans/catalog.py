"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "history",
    "snapshots",
    "rolling",
    "totals",
    "monitoring",
    "audits",
    "estimates",
)


def all_queries() -> dict[str, Query]:
    modules = (import_module(f"ledgertide.plans.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
