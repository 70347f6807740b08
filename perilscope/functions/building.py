"""Helpers for building column expressions and literal DataFrames."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, ddl_type: str) -> Column:
    """Return a list or dict as a single literal of the given type, constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value, default=str)), ddl_type)


def explode_literals(values: list, ddl_type: str) -> Column:
    """Return a generator expression that emits one row per value of a small list, such as months."""
    return explode(nested_literal(values, f"array<{ddl_type}>"))


def inline_literals(records: list[dict], ddl_fields: str) -> Column:
    """Return a generator expression that emits one row per record of a small list, with its fields as columns."""
    return inline(nested_literal(records, f"array<struct<{ddl_fields}>>"))


def create_literal_df(
    spark: SparkSession, rows: list[dict], ddl_fields: str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame` on a list, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(inline_literals(rows, ddl_fields))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    The optimizer pushes a filter through a projection by inlining the projected expression at
    every reference, which duplicates the work. It cannot do so through a generator.
    """
    return explode(array(expr))
