import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from perilscope.llm import queries
from perilscope.llm.exact_dedup import (
    History,
    verify_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from perilscope.llm.perfect_hash import PerfectHash
from tests.llm.support import row_multiset, documents, edge_case_rows
from tests.support import session_settings


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    digests = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 64


def test_digests_differing_only_in_last_word_get_distinct_slots():
    digests = np.array([[7, 7, 7, last_word] for last_word in range(20)], np.uint64)
    assert sorted(PerfectHash.build(digests).slots(digests)) == list(range(20))


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.register("documents", queries.read_documents(spark, data_dir).toArrow())
    expected = Counter(conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall())
    assert any(not is_kept for _, _, _, is_kept, _ in expected)
    assert row_multiset(queries.exact_duplicates(spark, data_dir)) == expected


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    rows = [
        (1, "Été"),
        (2, "ÉTé"),
        (3, "été"),
        (4, None),
        (5, "A b"),
        (6, "a  b"),
        (9, ""),
        (10, "a B"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert sorted(
        row_multiset(result_df, "doc_id", "keep_id", "group_size", "kept", "in_history")
    ) == [
        (1, 2, 2, False, False),
        (2, 2, 2, True, False),
        (3, 3, 1, True, False),
        (4, 9, 2, False, True),
        (5, 10, 2, False, True),
        (6, 6, 1, True, True),
        (9, 9, 2, True, True),
        (10, 10, 2, True, True),
    ]


def test_reports_every_edge_case_row_and_keeps_one_row_per_text(
    spark, without_broadcasts
):
    rows = [*edge_case_rows(), (40, "TWICE over"), (None, "NO ID"), (None, "X")]
    docs_df = documents(spark, rows)
    normalized_rows = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected_digests = Counter(
        (doc_id, hashlib.sha256(text).hexdigest()) for doc_id, text in normalized_rows
    )
    assert (
        row_multiset(find_exact_duplicates(docs_df), "doc_id", "text_sha256")
        == expected_digests
    )

    deduplicated_df = drop_exact_duplicates(docs_df)
    max_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(
            normalized_rows, key=lambda row: (row[0] is not None, row[0] or 0)
        )
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = Counter(
        ((row.text or "").encode().lower(), row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(max_id_by_text.items())


def test_stored_history_deduplicates_against_earlier_batches(spark, tmp_path):
    History.of(
        documents(spark, [(i, f"old {i}") for i in range(300)])
    ).shards.write.parquet(str(tmp_path / "history"))
    history = History(spark.read.parquet(str(tmp_path / "history")))
    batch_df = documents(
        spark,
        [(500, "OLD 7"), (501, "new 0"), *((600 + i, f"new {i}") for i in range(300))],
    )
    result_df = find_exact_duplicates(batch_df, history)
    dropped_rows = row_multiset(
        result_df.filter("NOT kept"), "doc_id", "keep_id", "in_history"
    )
    assert dropped_rows == {(500, 7, True): 1, (501, 600, False): 1}

    updated_history = history.extended(result_df)
    assert row_multiset(
        find_exact_duplicates(batch_df, updated_history), "doc_id", "kept"
    ) == row_multiset(result_df, "doc_id", "kept")
    next_batch_df = documents(
        spark, [(1000, "new 5"), (1001, "old 5"), (1002, "unseen")]
    )
    assert row_multiset(
        drop_exact_duplicates(next_batch_df, updated_history), "doc_id"
    ) == {(1002,): 1}


def test_skewed_text_is_spread_across_partitions(spark, without_broadcasts):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        hot_key_df = (
            find_exact_duplicates(docs_df)
            .withColumn("task", spark_partition_id())
            .filter("group_size > 1")
        )
        rows_per_partition = row_multiset(hot_key_df, "task", "keep_id", "group_size")
    assert {key[1:] for key in rows_per_partition} == {(29_997, 10_000)}
    assert len(rows_per_partition) >= 4


def test_verify_duplicates_raises_on_hash_collision(spark):
    docs_df = documents(spark, [(1, "one"), (2, "other")])
    collision_df = find_exact_duplicates(docs_df).withColumns(
        {"text_sha256": lit("same"), "group_size": lit(2)}
    )
    with pytest.raises(ValueError, match="Different texts"):
        verify_duplicates(collision_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
