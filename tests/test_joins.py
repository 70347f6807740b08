"""Check that the join strategies for tables too large to broadcast return the same rows as plain joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from perilscope import runtime
from perilscope.runtime import salted_join, sparse_join
from perilscope.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    session_settings,
    count_shuffled_records,
    table,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have join key 0, and a tenth of the rest have a null key."""
    return spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key", "id"
    )


@pytest.fixture
def notes(spark):
    return table(
        spark,
        "key long, note string",
        [(0, "hot"), (0, "twice"), (7, "cold"), (-1, "idle"), (None, "none")],
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 1024])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    rows, notes, monkeypatch, how, filter_words
):
    monkeypatch.setattr(runtime, "_FILTER_WORDS", filter_words)
    assert Counter(sparse_join(rows, notes, ["key"], how).collect()) == Counter(
        rows.join(notes, "key", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    rows, notes, how
):
    joined_rows = (
        salted_join(rows, notes, "key", col("id"), how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, rows.join(notes, "key", how).collect())
    )
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


def test_joins_handle_empty_input_on_either_side(rows, notes):
    assert salted_join(rows.limit(0), notes, "key", col("id")).count() == 0
    assert sparse_join(rows, notes.limit(0), ["key"], "left_anti").count() == 9000


def test_sparse_join_rejects_mismatched_key_types(rows, notes):
    with pytest.raises(TypeError, match="same types"):
        sparse_join(rows, notes.withColumn("key", col("key").cast("int")), ["key"])


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), keys=("id",))
    versioned_table.replace(
        spark.range(5000).selectExpr("id", "'old' AS value"), "start"
    )
    versioned_table.upsert(
        spark.range(0, 5000, 100).selectExpr("id", "'new' AS value"), "change"
    )
    current_df = versioned_table.read()
    assert_same_rows(
        current_df.collect(), [(i, "old" if i % 100 else "new") for i in range(5000)]
    )
    assert (
        100
        <= count_shuffled_records(current_df._jdf.queryExecution().executedPlan())
        < 110
    )
