"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split
into fixed-size blocks. A van der Corput sequence assigns schedule slots to sources, so any contiguous
range of slots approximates the target proportions. A source's k-th slot holds its k-th block.

Tables that scale with the corpus use sort-merge joins, which can spill to disk. Spark would otherwise
broadcast them based on their compressed file size, although they are over ten times larger in memory.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from perilscope.functions.building import nested_literal
from perilscope.llm.documents import (
    WORD_PATTERN,
    address,
    filter_kept_rows,
    stage_with_row_ids,
    sanitized_text,
)
from perilscope.runtime import lookup_join, get_shuffle_partitions, stage


def fixed_source_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. Unlisted and null sources get `default`."""
    weight_map = nested_literal(dict(weights), "map<string, double>")
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_source_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, with the null source last."""
    return get(
        nested_literal(list(weights), "array<double>"),
        (col("rank") % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan for sampling and ordering documents from multiple sources.

    Attributes:
        documents: One row per input row: `row_id`, `doc_id`, `address`, `source`, `size`, and its
            source's `source_size` and `target`.
        pieces: The document slices that make up the mix, ordered by block `slot` and then by `position`
            within the block. Each covers `words` words starting at `first_word`. `epoch` distinguishes
            repeats. Slot numbers are not contiguous, and only a source's last block may be partial.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return every input row with the number of words `taken` from it, including repeats."""
        word_counts = self.pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
        return self.documents.join(word_counts, "row_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def whole_rows(self, docs: DataFrame) -> DataFrame:
        """Return the selected `docs` with all their columns, once per occurrence, in schedule order.

        Texts are never truncated: one that crosses its source's target is included if at least half is taken.
        Equal slot ranges hold similar word counts, so the texts are range-partitioned without a sampling pass.
        """
        occurrences = self.pieces.groupBy("row_id", "epoch").agg(
            expr("sum(words) AS words"), expr("min(struct(slot, position)) AS place")
        )
        with_sizes = occurrences.join(self.documents.hint("merge"), "row_id")
        occurrences = stage(
            with_sizes.filter("2 * words >= size").select("address", "place")
        )
        distinct_docs = filter_kept_rows(
            docs, self.documents.selectExpr("address", "true AS kept"), "source"
        )
        keyed_docs = distinct_docs.select(
            address("source").alias("address"), struct("*").alias("doc")
        )
        num_partitions = get_shuffle_partitions(docs)
        num_slots = (occurrences.agg(F.max("place.slot")).first()[0] or 0) + 1
        scheduled = keyed_docs.join(occurrences.hint("merge"), "address")
        partitioned = scheduled.repartitionById(
            num_partitions, expr(f"int(place.slot * {num_partitions} DIV {num_slots})")
        )
        return partitioned.sortWithinPartitions("place").select("doc.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix in which each source contributes its target size, rounded to whole words.

    A null source is treated as a regular source. Null or empty texts have size 0 and are never selected.
    Rows with null or duplicate ids are counted separately. Empty input produces an empty mix. The
    plan is deterministic for given rows and seed, regardless of row order or partitioning.
    Texts are never truncated on read, and extra columns are ignored regardless of name.

    Args:
        docs: Rows with `doc_id`, `text` and `source`.
        weight: An expression over `source`, `source_size` and `rank` (by source name), such as
            `fixed_source_weights(...)` or `F.sqrt("source_size")`. Only sources with a positive weight contribute.
        share: The size of the mix as a fraction of the total word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        block_words: The number of words per block.
        seed: The seed for the document order, which is reshuffled every epoch.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The share cannot be negative, and epochs and block size must be at least 1"
        )
    size = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    rows = stage_with_row_ids(
        docs.select(
            "doc_id",
            address("source").alias("address"),
            expr("struct(source) key"),
            size,
        )
    )
    sizes = (
        rows.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("key.source"))
    )
    sources = _with_target_sizes(
        _rank_sources(sizes).withColumn("weight", weight), share, max_epochs
    )
    sources = stage(
        _with_block_ranges(sources, block_words).withColumnRenamed("rank", "stream")
    )
    source_lookup = sources.select(
        "key", "source", "stream", "source_size", "target", "quota"
    )
    documents = stage(
        lookup_join(rows, source_lookup, "key", col("row_id")).drop("key")
    )
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _schedule_blocks(sources).hint("merge"), ["stream", "block"]
    )
    return MixPlan(documents.drop("stream", "quota"), pieces.drop("stream", "block"))


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Stage the sources in sorted order, adding a partition index (`part`) and a zero-based global `rank`."""
    staged = stage_with_row_ids(sources.orderBy(asc_nulls_last("source")))
    local_ranks = staged.selectExpr(
        "* EXCEPT (row_id)", "int(row_id >> 33) AS part", f"row_id % {2**33} AS rank"
    )
    return local_ranks.withColumn(
        "rank", col("rank") + _partition_offset(local_ranks, lit(1))
    )


def _partition_offset(sources: DataFrame, value: Column) -> Column:
    totals = dict(sources.groupBy("part").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition, 0) for partition in range(max(totals, default=0))),
        initial=0,
    )
    return get(nested_literal(list(offsets), "array<long>"), col("part"))


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    sources = sources.withColumn("weight", expr("IF(weight > 0, double(weight), 0)"))
    weight = col("weight")
    cap = expr(f"IF(weight > 0, {max_epochs} * source_size, 0)")
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = cap <= weight * next_scale
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = (
            sources.agg(remaining_words / F.sum(when(~is_capped, weight))).first()[0]
            or 0.0
        )
    return sources.withColumn("target", least(cap.cast("double"), weight * scale))


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each source its range of the cumulative weights, measured in blocks."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    running_total = F.sum("blocks").over(Window.partitionBy("part").orderBy("rank"))
    return sources.withColumn(
        "upto", _partition_offset(sources, col("blocks")) + running_total
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    occurrences = documents.filter("size > 0 AND quota > 0").selectExpr(
        "*", "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch"
    )
    sort_key = xxhash64("address", "epoch", lit(seed))
    shuffled = occurrences.select(
        "row_id", "doc_id", "stream", "size", "quota", "epoch", sort_key.alias("draw")
    )
    bucket = struct("epoch", shiftright("draw", 64 - _choose_bucket_bits(documents)))
    with_offsets = _with_prefix_sum(shuffled, bucket, ["draw", "row_id"]).filter(
        "before < quota"
    )
    doc_blocks = with_offsets.selectExpr(
        "*", "least(before + size, quota) AS stop"
    ).selectExpr(
        "*",
        f"explode(sequence(before DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
    )
    return doc_blocks.withColumn(
        "start", expr(f"greatest(before, block * {block_words})")
    ).selectExpr(
        "stream",
        "block",
        "row_id",
        "doc_id",
        "epoch",
        f"start % {block_words} AS position",
        "start - before AS first_word",
        f"least(stop, (block + 1) * {block_words}) - start AS words",
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return the schedule `slot` for each `stream` and `block`.

    Bit-reversing 0, 1, 2, ... yields a low-discrepancy permutation of the integers below a power
    of two, so each source gets exactly one slot per block in its range.
    """
    num_blocks = sources.agg(F.max("upto")).first()[0] or 0
    bits = num_blocks.bit_length()
    width = math.ceil(2 ** (bits - _choose_bucket_bits(sources)))
    slots = sources.sparkSession.range(
        2**bits, numPartitions=get_shuffle_partitions(sources)
    )
    points = slots.selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {max(bits, 1)}, '0')), 2, 10)) point",
    )
    binned_ranges = sources.filter("blocks > 0").selectExpr(
        "stream",
        "upto",
        "blocks",
        f"explode(sequence((upto - blocks) DIV {width}, (upto - 1) DIV {width})) AS cell",
    )
    in_range = expr(
        f"point DIV {width} = cell AND point >= upto - blocks AND point < upto"
    )
    assigned = points.join(binned_ranges.hint("merge"), in_range)
    ranked = _with_prefix_sum(
        assigned.selectExpr("stream", "slot", "1L AS size"),
        expr(f"slot DIV {width}"),
        ["slot"],
    )
    return ranked.selectExpr("stream", "before AS block", "slot")


def _choose_bucket_bits(df: DataFrame) -> int:
    """Choose a bit count that gives each source a few buckets per task. It does not affect the resulting mix."""
    return get_shuffle_partitions(df).bit_length() + 1


def _with_prefix_sum(df: DataFrame, bucket: Column, order_by: list[str]) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` per stream, bucketed so no task processes a whole stream."""
    df = df.withColumn("bucket", bucket)
    totals = df.groupBy("stream", "bucket").agg(F.sum("size").alias("total"))
    offsets = totals.selectExpr(
        "stream",
        "bucket",
        "sum(total) OVER (PARTITION BY stream ORDER BY bucket) - total base",
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("stream", "bucket").orderBy(*order_by)
    ) - col("size")
    with_offsets = df.join(offsets.hint("merge"), ["stream", "bucket"])
    return with_offsets.withColumn("before", col("base") + local_offset).drop(
        "bucket", "base"
    )
