"""Near-duplicate detection by SimHash, with a grid join on segment popcounts.

Each fingerprint is split into segments whose popcounts are its grid coordinates. Flipping a bit
moves it one step, so Manhattan distance on the grid is a lower bound on Hamming distance.
Two points at most d steps apart share a cell within about d/2 steps of each. An equi-join on
neighbouring cells therefore yields the candidate pairs, and only those are checked for Hamming
distance. Fingerprints that cannot have a match are pruned before the cells are generated.
"""

import re
from itertools import chain, combinations, islice, pairwise, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from perilscope.llm.batches import map_texts
from perilscope.llm.documents import (
    MAX_BROADCAST_KEYS,
    address,
    filter_kept_rows,
    stage_with_row_ids,
)
from perilscope.operators.components import connected_components
from perilscope.runtime import repartition_for_compute, lookup_join, stage

SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 2**15
# Text is split into words one chunk at a time. Each chunk ends on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
# At distance 2 this gives 10 keys of about 38 bits, and one in 3 x 10^10 unrelated pairs shares a key.
_BLOCKS_PER_KEY = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    shifted_words = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_shingle, words), len(first_shingle))
        )
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(SHINGLE_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Find all pairs of distinct `fingerprint` values within Hamming distance `max_distance`.

    The result may contain duplicate pairs. Narrower segments mean more cells per point but fewer
    false candidates: two bits give about 50 cells, and one in 10^10 unrelated pairs collides. Use
    wider segments for distances above 2.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "Segments must have 2, 4, 8, 16 or 32 bits, and the distance cannot be negative"
        )
    mask = 2**segment_bits - 1
    shifts = range(0, 64, segment_bits)
    popcounts = (
        f"shiftleft(bigint(bit_count(shiftright(fingerprint, {shift}) & {mask})), {shift})"
        for shift in shifts
    )
    points = _drop_isolated_fingerprints(fingerprints, max_distance).selectExpr(
        "fingerprint", f"{' | '.join(popcounts)} AS home"
    )
    left_df = _explode_neighbour_cells(
        points, max_distance - max_distance // 2, segment_bits
    ).toDF("one", "cell")
    right_df = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "other", "cell"
    )
    # Force a sort-merge join: Spark estimates one cell per fingerprint and would broadcast millions of rows.
    candidates = repartition_for_compute(left_df, "cell").join(
        repartition_for_compute(right_df, "cell").hint("merge"), "cell"
    )
    return candidates.filter(
        f"one < other AND bit_count(one ^ other) <= {max_distance}"
    ).select("one", "other")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Fingerprints are deduplicated before the join, so exact duplicates never inflate the number of
    pairs. Only fingerprints with rows to drop are joined back; a document with no near duplicates
    is its own representative.

    Returns:
        One row per input row (empty for empty input): `doc_id`, `fingerprint`, `component_id` (the
        group's smallest id), `kept` and `address`. Null and empty texts have fingerprint zero and
        are matched like any other. Null ids sort last. Exactly one row per group is kept, even on
        ties. Texts are never truncated, and extra columns are ignored regardless of name.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    fingerprint_col = map_texts(lambda: compute_fingerprints, "long")
    hashed_docs = stage_with_row_ids(
        docs.select(
            "doc_id", address().alias("address"), fingerprint_col.alias("fingerprint")
        )
    )
    best_row = expr("min(struct(doc_id IS NULL, address, row_id)) AS best")
    fingerprint_groups = stage(
        hashed_docs.groupBy("fingerprint").agg(best_row, expr("count(*) AS copies"))
    )
    components = connected_components(
        find_similar_pairs(
            fingerprint_groups.select("fingerprint"), max_distance, segment_bits
        )
    )
    # Without the hint, Spark's size estimates would broadcast the larger side: all fingerprint groups.
    members = components.selectExpr("node AS fingerprint", "component").hint("merge")
    linked_groups = stage(fingerprint_groups.join(members, "fingerprint"))
    representatives = stage(
        linked_groups.groupBy("component").agg(F.min("best").alias("leader"))
    )
    member_keys = linked_groups.select("fingerprint", "component")
    assignments = lookup_join(
        member_keys,
        representatives,
        "component",
        col("fingerprint"),
        "inner",
        MAX_BROADCAST_KEYS,
    )
    duplicate_groups = fingerprint_groups.join(
        assignments, "fingerprint", "left"
    ).filter("copies > 1 OR leader.row_id != best.row_id")
    representative_lookup = duplicate_groups.withColumn(
        "leader", coalesce("leader", "best")
    ).selectExpr(
        "fingerprint",
        "leader.address.doc_id AS leader_id",
        "leader.row_id AS leader_row",
    )
    return lookup_join(
        hashed_docs,
        stage(representative_lookup),
        "fingerprint",
        col("row_id"),
        "left",
        MAX_BROADCAST_KEYS,
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "IF(leader_row IS NULL, doc_id, leader_id) AS component_id",
        "coalesce(leader_row, row_id) = row_id AS kept",
        "address",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row that `group_near_duplicates` keeps from each group, with all its columns."""
    return filter_kept_rows(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def _drop_isolated_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Keep every fingerprint that has another within `max_distance` bits, plus a few false positives.

    Each fingerprint is split into blocks, and each of its keys masks out `max_distance` of them.
    Similar fingerprints differ in at most that many blocks, so they share a key. Fingerprints are
    only counted per key, never paired.
    """
    block_count = max_distance + _BLOCKS_PER_KEY
    boundaries = (64 * block // block_count for block in range(block_count + 1))
    block_masks = [
        f"shiftleft({2 ** (high - low) - 1}L, {low})"
        for low, high in pairwise(boundaries)
    ]
    keys_sql = ", ".join(
        f"fingerprint & ({' | '.join(masks)})"
        for masks in combinations(block_masks, _BLOCKS_PER_KEY)
    )
    keyed_df = repartition_for_compute(fingerprints, "fingerprint").selectExpr(
        "fingerprint", f"explode(array({keys_sql})) AS key"
    )
    counted_df = repartition_for_compute(keyed_df, "key").withColumn(
        "holders", expr("count(*) OVER (PARTITION BY key)")
    )
    return repartition_for_compute(
        counted_df.filter("holders > 1").select("fingerprint"), "fingerprint"
    ).distinct()


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Emit a row per fingerprint and cell within `radius` steps. A cell id packs one popcount per segment."""
    popcount_sql = f"(shiftright(cell, at) & {2**segment_bits - 1})"
    neighbours_sql = f"""flatten(transform(sequence(0, 63, {segment_bits}), at -> transform(
        filter(array({popcount_sql} - 1, {popcount_sql} + 1), moved -> moved BETWEEN 0 AND {segment_bits}),
        moved -> cell ^ shiftleft({popcount_sql} ^ moved, at))))"""
    cells_sql = "array(home)"
    for _ in range(radius):
        cells_sql = f"array_distinct(flatten(transform({cells_sql}, cell -> array_prepend({neighbours_sql}, cell))))"
    return points.selectExpr("fingerprint", f"explode({cells_sql}) AS cell")
