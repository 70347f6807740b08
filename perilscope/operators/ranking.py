"""Row numbering and ranking helpers.

The windows here run in a single task. They are meant for per-state or per-pair results, which scale
with the number of states, not events. `top_n_rows` and `latest_per_key` are also safe on event-level data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    dense_rank,
    desc_nulls_last,
    isnotnull,
    max_by,
    row_number,
    struct,
    when,
)

from perilscope.config import PAIR_KEYS


def descending_order(
    measure: str, keys: Sequence[str] = PAIR_KEYS
) -> list[Column | str]:
    """Return the standard report sort order: `measure` descending, nulls last, ties broken by `keys`."""
    return [desc_nulls_last(measure), *keys]


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and prepend a 1-based `position` column."""
    position = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.select(position.alias("position"), "*").orderBy("position")


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order_by` with their `position`, avoiding a full sort."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def dense_rank_descending(measure: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the dense rank by `measure`, highest first. Null values get a null rank."""
    rank = dense_rank().over(
        Window.partitionBy(*partition_by).orderBy(desc_nulls_last(measure))
    )
    return when(isnotnull(measure), rank)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Partial aggregation before the shuffle avoids skew from hot keys."""
    latest = df.groupBy(key).agg(max_by(struct("*"), struct(*order_by)).alias("latest"))
    return latest.selectExpr(key, f"latest.* EXCEPT ({key})")
