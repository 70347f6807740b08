"""Exact quantiles for groups too large for a single task.

These functions operate on *value counts*: group keys, a `value` and its frequency in `weight`. Spark's
`percentile` holds all distinct values of a group in one task's memory, so large inputs are narrowed
first: values far from the target ranks are merged into buckets (the `band` column), preserving ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct
from pyspark.sql.types import ArrayType

from perilscope.runtime import broadcast_if_small, materialize

# Maximum number of values left unmerged around a target rank.
MAX_EXACT_VALUES = 400_000

# Buckets per factor of e in each pass. At the finest resolution, a bucket spans about 1,000 distinct doubles.
_RESOLUTIONS = (2**3, 2**13, 2**23, 2**33, 2**43)

# Offset that keeps the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746

# SQL for the weight of a bucket's non-null values.
_NON_NULL_WEIGHT_SQL = "IF(band IS NULL, 0, weight)"


def count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute and materialize the value counts of a column per group."""
    value = col(column).alias("value")
    return materialize(df.groupBy(*keys, value).agg(count("*").alias("weight")))


def weighted_quantile(fraction: float) -> Column:
    """Aggregate narrowed value counts to an exact, linearly interpolated quantile, ignoring nulls."""
    return expr(f"percentile(value, {fraction!r}D, weight)")


def narrow_to_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    max_row_count: int | None = None,
) -> DataFrame:
    """Limit the number of values per group while preserving the quantiles at `fractions`.

    Large inputs are merged into logarithmic buckets, except for the buckets containing a target rank.
    Only bucket aggregates are shuffled. The resolution increases while any target bucket is too large.

    Args:
        value_counts: Stored or materialized value counts. Extra columns are summed when rows are merged.
        keys: The grouping columns, which must not be null. An array key assigns its row to the
            group of each element. Array keys are exploded only after narrowing.
        fractions: The quantiles that must stay exact.
        max_row_count: An upper bound on the input row count, if already known. Avoids a `count()`.
    """
    if (
        value_counts.count() if max_row_count is None else max_row_count
    ) > MAX_EXACT_VALUES:
        for resolution in _RESOLUTIONS:
            value_counts, max_bucket_size = _merge_non_target_buckets(
                value_counts, keys, fractions, resolution
            )
            if max_bucket_size <= MAX_EXACT_VALUES:
                break
    return explode_array_keys(value_counts, keys)


def explode_array_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each array-typed column in `keys`."""
    for key in keys:
        if isinstance(df.schema[key].dataType, ArrayType):
            df = df.withColumn(key, explode(key))
    return df


def _merge_non_target_buckets(
    value_counts: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    resolution: int,
) -> tuple[DataFrame, int]:
    """Return the narrowed value counts and the row count of the largest target bucket in any group."""
    bucketed = value_counts.selectExpr("*", f"{_bucket_sql(resolution)} AS band")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in value_counts.columns
        if name not in (*keys, "value")
    ]
    buckets = bucketed.groupBy(*keys, "band").agg(
        expr("min(value) AS value"), expr("count(*) AS band_size"), *sum_aggs
    )

    partition_by = _partition_by_sql(keys)
    over_bucket = f"OVER ({partition_by} ORDER BY band RANGE CURRENT ROW)"
    cum_weight = f"sum({_NON_NULL_WEIGHT_SQL}) OVER ({partition_by} ORDER BY band)"
    target_ranks = (
        f"{fraction!r}D * (sum({_NON_NULL_WEIGHT_SQL}) OVER ({partition_by}) - 1)"
        for fraction in fractions
    )
    is_target = " OR ".join(
        f"{rank} BETWEEN {cum_weight} - sum(weight) {over_bucket} - 1 AND {cum_weight}"
        for rank in target_ranks
    )
    target_sizes = explode_array_keys(
        buckets.withColumn("sums", struct("*")), keys
    ).selectExpr(
        "sums",
        f"IF(band IS NOT NULL AND ({is_target}), sum(band_size) {over_bucket}, 0) AS load",
    )
    buckets = materialize(
        target_sizes.groupBy("sums")
        .agg(F.max("load").alias("load"))
        .select("sums.*", "load")
    )

    target_buckets = broadcast_if_small(
        buckets.filter("load > 0").select(*keys, "band")
    )
    exact_values = bucketed.join(target_buckets, [*keys, "band"], "left_semi").select(
        value_counts.columns
    )
    narrowed = materialize(
        exact_values.union(buckets.filter("load = 0").select(value_counts.columns))
    )
    return narrowed, buckets.agg(F.max("load")).first()[0]


def _partition_by_sql(keys: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no `keys`."""
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _bucket_sql(resolution: int) -> str:
    """Build SQL for a bucket index that is non-decreasing in `value`, and null for a null value."""
    magnitude = f"ceil((ln(abs(value)) + {_LOG_OFFSET}) * {resolution})"
    return f"IF(value = 0, 0, bigint(signum(value)) * {magnitude})"
