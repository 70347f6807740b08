"""Session setup, shared scratch storage, and join strategies for large tables and skewed keys."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType

from perilscope.functions.building import quoted
from perilscope.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20

_FIELD_BYTES = 16
# A Bloom filter with this many words has an estimated broadcast size of 64 MB.
# With 20 million keys, it filters out 92% of non-matching rows.
_FILTER_WORDS = 2**21
_MAX_HOT_KEYS = 10_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. They also run in any caller-provided session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("perilscope").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which all executors reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="perilscope-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which keeps event-level data compact and allows column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Check whether a stored or materialized `df` is within the broadcast size limit and `max_rows`."""
    size_exprs = (
        (
            f"{_FIELD_BYTES} + coalesce(octet_length(string({quoted(field.name)})), 0)"
            if isinstance(field.dataType, StringType | BinaryType)
            or not isinstance(field.dataType, AtomicType)
            else str(_FIELD_BYTES)
        )
        for field in df.schema
    )
    size_bytes, row_count = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)", "count(*)"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES and (
        max_rows is None or row_count <= max_rows
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized `df` if it is within the size limit.

    Larger DataFrames are returned without a hint and get a shuffle join. Use `lookup_join` if the
    join key may be skewed.
    """
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_source: Column,
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a stored `lookup_df` that has few rows per key.

    Broadcasts `lookup_df` if it is within the size limit and `max_broadcast_rows`. Otherwise falls
    back to `salted_join`.
    """
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return df.join(broadcast(lookup_df), key, how)
    # Without the merge hint, Spark could still broadcast a table whose compressed files are small.
    return salted_join(df, lookup_df.hint("merge"), key, salt_source, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with one shuffle per side, salting the hot keys of `df` to spread them across all partitions.

    A shuffle-free pass finds the keys that would fill half a partition. Those keys are salted using
    `salt_source`, which must vary within a key, and their `lookup_df` rows are replicated for every salt.
    """
    num_partitions = get_shuffle_partitions(df)
    key_hash = _key_hash_sql(df, lookup_df, [key])
    salt_col = _unique_name("salt")
    hot_keys_df = df.selectExpr(f"{key_hash} AS digest").freqItems(
        ["digest"], 1 / min(2 * num_partitions, _MAX_HOT_KEYS)
    )
    num_salts_sql = f"IF({key_hash} IN ({', '.join(map(str, hot_keys_df.first()[0])) or 'NULL'}), {num_partitions}L, 1L)"
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(salt_source), expr(num_salts_sql))
    )
    replicated_df = lookup_df.withColumn(
        salt_col, expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join a wide `df` to a stored `lookup_df` that matches few of its rows, avoiding a full shuffle of `df`.

    Broadcasts `lookup_df` if it is within the size limit and `max_broadcast_rows`. Otherwise broadcasts
    a fixed-size Bloom filter of its keys and shuffles only the rows that pass the filter for the exact
    join. The false positive rate, and therefore the shuffle size, grows with the number of keys.
    """
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return df.join(broadcast(lookup_df), keys, how)
    key_hash = _key_hash_sql(df, lookup_df, keys)
    word_col = _unique_name("word")
    bits_col = _unique_name("bits")
    word_index = f"pmod({key_hash} >> 12, {_FILTER_WORDS})"
    mask = f"(1L << ({key_hash} & 63) | 1L << ({key_hash} >> 6 & 63))"
    bloom_df = broadcast(
        stage(
            lookup_df.groupBy(expr(f"{word_index} AS {word_col}")).agg(
                expr(f"bit_or({mask}) AS {bits_col}")
            )
        )
    )
    may_match = expr(f"{word_index} = {word_col} AND {mask} & ~{bits_col} = 0")
    joined_df = df.join(bloom_df, may_match, "left_semi").join(
        lookup_df.hint("merge"), keys, how
    )
    return (
        joined_df.unionByName(df.join(bloom_df, may_match, "left_anti"))
        if how == "left_anti"
        else joined_df
    )


def _key_hash_sql(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> str:
    """Build a SQL expression that hashes the join keys. Types must match for equal values to hash equally."""
    quoted_keys = list(map(quoted, keys))
    if df.select(quoted_keys).dtypes != lookup_df.select(quoted_keys).dtypes:
        raise TypeError(
            f"The keys {keys} must have the same types on both sides of the join"
        )
    return f"xxhash64({', '.join(quoted_keys)})"


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work with a fixed partition count, since AQE coalesces by byte size alone."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
