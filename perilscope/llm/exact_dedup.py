"""Exact deduplication against a history index stored as minimal perfect hash tables.

Texts are duplicates if they are identical after ASCII lowercasing; a null text is treated as empty.
Duplicate detection shuffles only the SHA-256 digests, not the texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, sha2, unhex, when, xxhash64
from pyspark.sql.types import StructType

from perilscope.llm.batches import get_bytes_and_offsets
from perilscope.llm.documents import (
    address,
    filter_kept_rows,
    lower_ascii,
    stage_with_row_ids,
    sanitized_text,
)
from perilscope.llm.perfect_hash import DIGEST_WORDS, PerfectHash
from perilscope.runtime import get_shuffle_partitions, sparse_join, stage

# A shard with this many slots takes about 11 MB.
SLOTS_PER_SHARD = 250_000

_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests array<binary>, winners array<long>"


@dataclass(frozen=True)
class History:
    """An index of the distinct texts seen so far. `shards` can be written as Parquet and read back later.

    Each row is one shard: a perfect hash function and its slots. Each slot holds a full digest and the
    `doc_id` of the document retained for it. Digests are hash-partitioned evenly across the shards.
    """

    shards: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame) -> "History":
        """Index the texts in `docs_df`. Among duplicates, the document with the largest id is retained."""
        return _build_history_index(
            stage(docs_df.select(_text_digest().alias("digest"), "doc_id"))
        )

    def extended(self, decisions_df: DataFrame) -> "History":
        """Return a new history that adds the texts kept by `find_exact_duplicates` when run against this one."""
        existing_df = self.shards.selectExpr(
            "inline(arrays_zip(digests, winners)) AS (digest, doc_id)"
        )
        new_df = decisions_df.filter("kept").selectExpr(
            "unhex(text_sha256) AS digest", "doc_id"
        )
        return _build_history_index(existing_df.unionByName(new_df))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add `is_member` and `winner` columns by looking up `digest`. Each digest must occur in only a few rows."""
        first_shard = self.shards.select("shard_count").first()
        probes_df = df.withColumn(
            "shard",
            _shard_id(
                first_shard.shard_count if first_shard else get_shuffle_partitions(df)
            ),
        )
        schema = (
            StructType(list(probes_df.schema))
            .add("is_member", "boolean")
            .add("winner", "long")
        )
        return (
            probes_df.groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(_probe_shard, schema)
            .drop("shard")
        )


def find_exact_duplicates(
    docs_df: DataFrame, history: History | None = None
) -> DataFrame:
    """Determine, for every row of `docs_df`, which document to retain for its text.

    A text already in `history` resolves to the document retained there. The remaining texts are grouped
    by digest, and the largest id is retained. If no history is given, one is built from the upper half
    of the id range. Those ids take precedence over the rest, so every group retains its largest id.

    Returns:
        Exactly one row per input row, with `doc_id`, `keep_id`, `group_size` (rows of `docs_df` with
        the same text), `kept`, `text_sha256`, `in_history` and `address`. Null ids rank last. Among rows
        with the same id and text, only one is kept. Reprocessing a batch gives the same decisions.
        Texts are never truncated, and additional columns are ignored regardless of their names.
    """
    digests_df = stage_with_row_ids(
        docs_df.select(
            "doc_id", address().alias("address"), _text_digest().alias("digest")
        )
    )
    history = history or _build_history_index(_filter_upper_id_range(digests_df))

    # Salt the key first so that a heavily duplicated text does not skew a single task.
    salted_df = digests_df.withColumn(
        "salt", pmod(xxhash64("row_id"), lit(get_shuffle_partitions(digests_df)))
    )
    partial_agg_df = salted_df.groupBy("digest", "salt").agg(
        expr("count(*) AS copies"), expr("max(struct(address, row_id)) AS best")
    )
    digest_window = Window.partitionBy("digest")
    best_row = F.max("best").over(digest_window)
    resolved_df = history.look_up(partial_agg_df).select(
        "digest",
        "salt",
        "is_member",
        when(col("is_member"), col("winner"))
        .otherwise(best_row["address"]["doc_id"])
        .alias("keep_id"),
        F.sum("copies").over(digest_window).alias("group_size"),
        best_row["row_id"].alias("best_row"),
    )
    return salted_df.join(resolved_df, ["digest", "salt"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row_id = best_row AND doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "is_member AS in_history",
        "address",
    )


def verify_duplicates(decisions_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Check for hash collisions by comparing the normalized texts in each duplicate group, then return `decisions_df`.

    Raises:
        ValueError: If a group contains different texts, so deduplicating it would lose data.
    """
    decisions_df = stage(decisions_df)
    duplicates_df = stage(
        decisions_df.filter("group_size > 1")
        .select("address", "text_sha256")
        .distinct()
    )
    texts_df = sparse_join(
        docs_df.select(address().alias("address"), "text"), duplicates_df, ["address"]
    )
    text_counts_df = (
        texts_df.select("text_sha256", lower_ascii(sanitized_text()))
        .distinct()
        .groupBy("text_sha256")
        .count()
    )
    if collision := text_counts_df.filter("count > 1").first():
        raise ValueError(
            f"Different texts were grouped under the digest {collision.text_sha256}"
        )
    return decisions_df


def drop_exact_duplicates(
    docs_df: DataFrame, history: History | None = None
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their columns."""
    return filter_kept_rows(
        docs_df, verify_duplicates(find_exact_duplicates(docs_df, history), docs_df)
    )


def _text_digest() -> Column:
    return unhex(sha2(lower_ascii(sanitized_text()), 256))


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count))


def _filter_upper_id_range(df: DataFrame) -> DataFrame:
    min_id, max_id = df.selectExpr(
        "coalesce(min(doc_id), 0)", "coalesce(max(doc_id), 0)"
    ).first()
    return df.filter(col("doc_id") > (min_id + max_id) // 2)


def _build_history_index(df: DataFrame) -> History:
    """Build the index from staged `digest` and `doc_id` rows, with several shards per shuffle partition."""
    shard_count = max(
        4 * get_shuffle_partitions(df), math.ceil(df.count() / SLOTS_PER_SHARD)
    )
    entries_df = df.groupBy("digest").agg(F.max("doc_id").cast("long").alias("winner"))
    shards_df = (
        entries_df.withColumn("shard", _shard_id(shard_count))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return History(stage(shards_df.withColumn("shard_count", lit(shard_count))))


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(digests)[0].view("<u8").reshape(-1, DIGEST_WORDS)


def _build_shard(entries: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(entries["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(digests)
    slots = entries.take(np.argsort(perfect_hash.slots(digests)))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": pa.ListArray.from_arrays(
                [0, len(slots)], slots["digest"].combine_chunks()
            ),
            "winners": pa.ListArray.from_arrays(
                [0, len(slots)], slots["winner"].combine_chunks()
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up digests in a shard. A perfect hash can map unknown keys to any slot, so the full digest must match."""
    is_member = np.zeros(len(probes), bool)
    keep_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(shard):
        digests = _digests_to_uint64(probes["digest"].combine_chunks())
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(digests)
        is_member = (slots >= 0) & (
            _digests_to_uint64(shard["digests"][0].values)[slots] == digests
        ).all(axis=1)
        keep_ids = shard["winners"][0].values.take(pa.array(slots, mask=~is_member))
    return probes.append_column("is_member", pa.array(is_member)).append_column(
        "winner", keep_ids
    )
