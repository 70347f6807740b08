from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id

from perilscope import runtime
from perilscope.sources import files
from perilscope.sources.databases import CatalogDatabase, JdbcDatabase
from perilscope.sources.versioned import VersionedTable
from tests.support import assert_same_rows, session_settings, table


@pytest.fixture
def rows(spark):
    return lambda *records: table(spark, "id int, name string", records)


def test_upserts_are_merged_by_key_and_compacted(spark, tmp_path, rows):
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/odd [name]", keys=("id",), compact_after=3
    )
    versioned_table.replace(rows((1, "a"), (1, "twin"), (2, "b"), (3, "c")), "start")
    versioned_table.upsert(rows((1, "A"), (4, "d")), "one")
    versioned_table.upsert(
        rows((2, None), (4, "D")), "two", delete_where=isnull("name")
    )
    assert versioned_table.superseded() == []
    versioned_table.upsert(rows((2, "back")), "three")

    reopened_table = VersionedTable(spark, versioned_table.path, keys=("id",))
    assert_same_rows(reopened_table.read(as_of="two"), [(1, "A"), (3, "c"), (4, "D")])
    assert_same_rows(reopened_table.read(), [(1, "A"), (2, "back"), (3, "c"), (4, "D")])
    assert [version.label for version in reopened_table.superseded()] == [
        "start",
        "one",
        "two",
        "three",
    ]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for label in ("a", "b", "b"):
        versioned_table.append(rows((1, label)), label)
    assert_same_rows(versioned_table.read(), [(1, "a"), (1, "b")])


def test_appends_are_compacted_and_replays_stay_idempotent(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path), compact_after=3)
    for batch_id in [*range(4), 3, *range(4, 10), 9]:
        versioned_table.append(rows((batch_id, "row")), f"batch{batch_id}")
    assert_same_rows(
        versioned_table.read(), [(batch_id, "row") for batch_id in range(10)]
    )
    assert len({Path(file).parent for file in versioned_table.read().inputFiles()}) == 2


def test_write_and_read_avoid_listing_all_version_directories(
    spark, tmp_path, rows, monkeypatch
):
    for version in range(10_050):
        version_dir = (
            tmp_path
            / f"{version // 10_000 * 10_000:010d}/{version // 100 * 100:010d}/{version:010d}-0-full-old"
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    listings, original_find = [], files.find

    def spy_find(*args):
        listings.append(original_find(*args))
        return listings[-1]

    monkeypatch.setattr(files, "find", spy_find)
    VersionedTable(spark, str(tmp_path)).replace(rows((1, "new")), "new")
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(1, "new")])
    assert sum(map(len, listings)) < 300


def test_ignores_uncommitted_write(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(rows((1, "old")), "first")
    uncommitted_dir = (
        tmp_path / "0000000000" / "0000000000" / "0000000001-0-full-second"
    )
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert_same_rows(versioned_table.read(), [(1, "old")])
    versioned_table.replace(rows((1, "new")), "second")
    assert_same_rows(versioned_table.read(), [(1, "new")])


def test_rejects_path_traversal_in_label(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, str(tmp_path)).replace(rows(), "../outside")


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_replace_table_overwrites_existing_rows(spark, tmp_path, rows, kind):
    # Derby ships with Spark and runs in-process, so no database server is needed.
    database = {
        "catalog": CatalogDatabase(spark, "replaced", f"{tmp_path}/it's here"),
        "jdbc": JdbcDatabase(spark, "jdbc:derby:memory:replaced;create=true"),
    }[kind]
    database.replace_table("lines", rows((1, "a"), (2, "b")))
    assert database.read_table("lines").count() == 2
    database.replace_table("lines", rows((3, "é")))
    assert_same_rows(database.read_table("lines"), [(3, "é")])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        runtime.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.sparkContext.getCheckpointDir())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_small_tables_get_broadcast_hint(rows, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    small_df = rows((1, "a"))
    large_df = rows((1, "a" * 1000))
    assert runtime.broadcast_if_small(small_df) is not small_df
    assert runtime.broadcast_if_small(large_df) is large_df


def test_salts_skewed_key_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    events_df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id)) AS place"
    )
    lookup_df = table(
        spark, "place string, entry int", [("hot", 1), ("hot", 2), ("7", 3)]
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = runtime.lookup_join(
            events_df, lookup_df, "place", col("id"), "left"
        )
        partition_counts = (
            joined_df.groupBy("entry", spark_partition_id()).count().collect()
        )
    totals = {
        entry: sum(row["count"] for row in partition_counts if row.entry == entry)
        for entry in (1, 2, 3, None)
    }
    assert totals == {1: 3000, 2: 3000, 3: 1, None: 5999}
    assert max(row["count"] for row in partition_counts if row.entry == 1) < 1600
