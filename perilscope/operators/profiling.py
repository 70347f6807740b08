"""Column profiling for any DataFrame. Each profile has one row per column, even for empty input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from perilscope.functions.building import create_literal_df, nested_literal, quoted
from perilscope.functions.numbers import finite
from perilscope.operators.quantiles import (
    narrow_to_quantiles,
    count_values,
    weighted_quantile,
)
from perilscope.runtime import materialize

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def _type_category(data_type: DataType) -> str:
    return next(
        (name for types, name in _TYPE_CATEGORIES if isinstance(data_type, types)),
        data_type.typeName(),
    )


def _count_non_missing_sql(field: StructField, condition: str = "true") -> str:
    """Build SQL that counts a column's non-null values, treating NaN as null."""
    name = quoted(field.name)
    value = (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, FloatType | DoubleType)
        else name
    )
    return f"count({value}) FILTER (WHERE {condition})"


def _aggregate_per_column(
    df: DataFrame, labels: list[dict], label_ddl: str, agg_exprs: list[str]
) -> DataFrame:
    """Evaluate all `agg_exprs` in one pass and return a row for each, prefixed with its label fields."""
    structs = ", ".join(f"struct({agg_expr})" for agg_expr in agg_exprs)
    label = nested_literal(labels, f"array<struct<{label_ddl}>>")[col("place")]
    return (
        df.selectExpr(f"array({structs}) AS figures")
        .selectExpr("posexplode(figures) AS (place, figure)")
        .select(label.alias("label"), "figure")
        .select("label.*", "figure.*")
    )


def _reindex_by_columns(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = [{"column_name": name} for name in columns]
    all_columns = create_literal_df(profile.sparkSession, records, "column_name string")
    return all_columns.join(profile, "column_name", "left")


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type category and count of non-missing values."""
    labels = [
        {
            "column_name": field.name,
            "ordinal": ordinal,
            "value_kind": _type_category(field.dataType),
        }
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    agg_exprs = [
        f"count(*) AS total_rows, {_count_non_missing_sql(field)} AS non_null"
        for field in df.schema
    ]
    return _aggregate_per_column(
        df, labels, "column_name string, ordinal int, value_kind string", agg_exprs
    )


def null_counts(df: DataFrame, stage_filters: Mapping[str, str]) -> DataFrame:
    """Count nulls and NaNs per column for each named SQL condition in `stage_filters`, in one pass."""
    labels, agg_exprs = [], []
    for stage_name, condition in stage_filters.items():
        total_sql = f"count_if({condition})"
        for field in df.schema:
            labels.append({"stage": stage_name, "column_name": field.name})
            agg_exprs.append(
                f"{total_sql} - {_count_non_missing_sql(field, condition)} AS null_count, {total_sql} AS total_rows"
            )
    return _aggregate_per_column(
        df, labels, "stage string, column_name string", agg_exprs
    )


def profile_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    labels = [{"column_name": name} for name in df.columns]
    agg_exprs = [
        f"count({name}) AS non_null, hll_sketch_estimate(hll_sketch_agg("
        f"nvl2({name}, xxhash64({name}), NULL), {_SKETCH_BITS})) AS approx_distinct"
        for name in map(quoted, df.columns)
    ]
    return _aggregate_per_column(df, labels, "column_name string", agg_exprs)


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    finite_values = (
        df.selectExpr(*(f"double({name}) AS {name}" for name in map(quoted, columns)))
        .unpivot([], None, "column_name", "value")
        .filter(finite(col("value")).isNotNull())
    )
    value_counts = count_values(finite_values, ["column_name"], "value")
    means = materialize(
        value_counts.groupBy("column_name").agg(
            expr("sum(value * weight) / sum(weight) AS mean_value")
        )
    )
    # Broadcast the means (one row per column). Two-pass variance avoids catastrophic cancellation.
    moments = (
        value_counts.join(broadcast(means), "column_name")
        .groupBy("column_name", "mean_value")
        .agg(
            expr("sum(weight) AS value_count"),
            expr(
                "sqrt(try_divide(sum(weight * pow(value - mean_value, 2)), sum(weight) - 1)) AS std_value"
            ),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    quartiles = (
        narrow_to_quantiles(value_counts, ["column_name"], list(_QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            *(
                weighted_quantile(fraction).alias(name)
                for name, fraction in _QUARTILES.items()
            )
        )
    )
    return _reindex_by_columns(
        moments.join(quartiles, "column_name"), columns
    ).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean_value",
        "std_value",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Compute the count, exact distinct count and mode (smallest value on ties) of each string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    profile = (
        df.unpivot([], list(map(quoted, string_cols)), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("weight"))
        .groupBy("column_name")
        .agg(
            expr("sum(weight) AS value_count"),
            expr("count(*) AS unique_count"),
            expr("min(struct(-weight, value, weight)) AS top"),
        )
    )
    return _reindex_by_columns(profile, string_cols).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "coalesce(unique_count, 0) AS unique_count",
        "top.value AS top_value",
        "top.weight AS top_count",
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(
        lit(column).alias("column_name"), col(column).alias("value")
    ).distinct()
