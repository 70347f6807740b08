"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write output use a new scratch directory, which exists for the lifetime of the
application. Use `perilscope.jobs` or `perilscope.streaming` to write to a custom location.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "cleaning",
    "profiling",
    "vulnerability",
    "losses",
    "weather",
    "budget",
    "locations",
    "models",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
