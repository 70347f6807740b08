"""Column expressions for documents, and helpers for applying keep/drop decisions to full rows."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    translate,
    xxhash64,
)

from perilscope.runtime import sparse_join, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Broadcasting costs 100 to 250 bytes per compact document key. Above this limit, joins use a shuffle.
MAX_BROADCAST_KEYS = 2**18


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def address(*extra_cols: str) -> Column:
    """Return a compact join key that identifies a row across scans, even if its id is null or not unique."""
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def stage_with_row_ids(df: DataFrame) -> DataFrame:
    """Stage `df` with a `row_id` column: 2^33 times the partition id, plus the row's index in the partition.

    Staging keeps the ids stable, since a task retry could otherwise change them.
    """
    return stage(df.withColumn("row_id", monotonically_increasing_id()))


def filter_kept_rows(
    docs_df: DataFrame, decisions_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one full row of `docs_df` for each address marked as kept.

    `decisions_df` must have an `address(*extra_cols)` and a `kept` flag for every row of `docs_df`.
    Only dropped or duplicated addresses are joined. The joins shuffle no text if those addresses fit
    in a broadcast; otherwise they shuffle only the texts that match a Bloom filter of the addresses.
    """
    counts_df = decisions_df.groupBy("address").agg(
        expr("bool_or(kept) AS kept"), expr("count(*) AS copies")
    )
    flagged_df = stage(counts_df.filter("NOT kept OR copies > 1").drop("copies"))
    keyed_df = docs_df.select(
        address(*extra_cols).alias("address"), struct("*").alias("doc")
    )
    unique_df = sparse_join(
        keyed_df,
        flagged_df.select("address"),
        ["address"],
        "left_anti",
        MAX_BROADCAST_KEYS,
    )
    duplicate_keys_df = flagged_df.filter("kept").select("address")
    duplicates_df = sparse_join(
        keyed_df, duplicate_keys_df, ["address"], "left_semi", MAX_BROADCAST_KEYS
    )
    deduplicated_df = duplicates_df.groupBy("address").agg(
        expr("min_by(doc, to_json(doc)) AS doc")
    )
    return unique_df.union(deduplicated_df).select("doc.*")
