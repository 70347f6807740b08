"""Builders for small synthetic test inputs, and helpers for comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilscope.plans.sql import build_standalone_sql


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark config options. They are unset on exit, not restored to their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def count_shuffled_records(plan):
    """Return the total number of shuffle records written by the exchanges in an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_counts = (
        count_shuffled_records(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return sum(child_counts) + (metric.get().value() if metric.isDefined() else 0)


def write_parquet_rows(path, schema, rows):
    """Write dicts to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def event(event_id, hazard="Flood", location="Assam", year=2000, damage=None, **other):
    base_fields = {
        "event_id": event_id,
        "country": "India",
        "disaster_group": "Natural",
        "disaster_type": hazard,
    }
    damage_text = None if damage is None else str(damage)
    return (
        base_fields
        | {"location": location, "start_year": year, "total_damage_000_us": damage_text}
        | other
    )


def state(name, priority=0, country="India", city="Capital", **other):
    normals = {"normal_rain": 0.0, "normal_temp": 20.0, "normal_wind": 0.0}
    ranges = {"rain_range": 100.0, "temp_range": 10.0, "wind_range": 10.0}
    return (
        {"state": name, "match_priority": priority, "country": country, "city": city}
        | normals
        | ranges
        | other
    )


def slot(temp=20, wind=3, rain=None, **other):
    return (
        {"main": {"temp": temp}, "wind": {"speed": wind}}
        | ({} if rain is None else {"rain": {"3h": rain}})
        | other
    )


def make_fetch(fetch_id, payload, city="Guwahati", at="2026-02-01 00:00", status=200):
    body = json.dumps({"list": payload}) if isinstance(payload, list) else payload
    return {
        "fetch_id": fetch_id,
        "city": city,
        "fetched_at": parse_timestamp(at),
        "http_status": status,
        "payload": body,
    }


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def collect_by_key(df: DataFrame, *keys):
    """Collect rows into a dict and assert that the keys are unique. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_reference_sql(data_dir, name, **table_overrides):
    """Run the named reference query on a directory of Parquet tables and return the DuckDB relation."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in table_overrides:
            conn.register(path.stem, table_overrides[path.stem])
        else:
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return conn.sql(build_standalone_sql(name))


def _sort_rows(rows):
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]

    def sort_key(row):
        exact_values = [
            repr(value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        return exact_values, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
