"""A versioned Parquet table with atomic commits, so readers never see a partial write.

Each write goes to a new numbered directory and is committed once Spark writes its `_SUCCESS` marker.
An interrupted write leaves the table unchanged. Files are never modified or deleted. Concurrent writers
are not supported. Directories are nested in groups of 100 to keep listing the active versions cheap.
"""

import math
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from perilscope.functions.building import quoted
from perilscope.runtime import sparse_join
from perilscope.sources import files
from perilscope.sources.schemas import BOOLEAN, LONG, build_schema

_FULL = "full"
_ADDED = "added"
_MERGED = "merged"
_CHANGED = "changed"
_CHANGE_METADATA_SCHEMA = build_schema(_number=LONG, _deleted=BOOLEAN)


class Version(NamedTuple):
    """A committed write that supersedes all earlier versions numbered `since` or higher."""

    number: int
    since: int
    kind: str
    label: str
    path: str


class VersionedTable:
    """A table that supports full overwrites, plus either appends or upserts by key.

    Upserts are merge-on-read: only the changed rows are written. After `compact_after` upserts, the
    table is compacted into a full snapshot. Appends use tiered compaction, where every `compact_after`
    versions of one level are merged into one of the next, so each row is rewritten only a few times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: tuple[str, ...] = (),
        compact_after: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def version(self, label: str) -> Version | None:
        """Return the latest committed version with this label, or None."""
        return next(
            (version for version in self._newest_first() if version.label == label),
            None,
        )

    def last_label(self) -> str | None:
        """Return the label of the latest committed version, or None."""
        return next((version.label for version in self._newest_first()), None)

    def superseded(self) -> list[Version]:
        """Return the versions that the current snapshot no longer uses, for a retention job to delete."""
        active_versions = set(self._in_use())
        return [
            version for version in self.versions() if version not in active_versions
        ]

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`."""
        self._write(self._conform(df), _FULL, label, since=0)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows. Reusing the latest label supersedes that append, so retries are idempotent."""
        df = self._conform(df)
        latest_version = next(self._newest_first(), None)
        if latest_version and (latest_version.kind, latest_version.label) == (
            _ADDED,
            label,
        ):
            self._write(df, _ADDED, label, latest_version.since)
        else:
            self._merge_appends()
            self._write(df, _ADDED, label)

    def upsert(
        self, df: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete_where` delete their key."""
        is_deleted = lit(False) if delete_where is None else delete_where
        self._write(self._conform(df, is_deleted.alias("_deleted")), _CHANGED, label)
        if (
            sum(version.kind == _CHANGED for version in self._in_use())
            >= self.compact_after
        ):
            self.replace(self.read(), label)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the version labelled `as_of`."""
        target_version = None if as_of is None else self.version(as_of)
        if as_of is not None and target_version is None:
            raise KeyError(as_of)
        active_versions = self._in_use(
            target_version.number if target_version else math.inf
        )
        if self.schema is None:
            if not active_versions:
                raise FileNotFoundError(f"Nothing has been published at {self.path}")
            stored_df = self.spark.read.parquet(
                files.escape_glob(active_versions[0].path)
            )
            self.schema = stored_df.drop(*_CHANGE_METADATA_SCHEMA.names).schema

        change_paths = [
            version.path for version in active_versions if version.kind == _CHANGED
        ]
        base_paths = [
            version.path for version in active_versions if version.kind != _CHANGED
        ]
        if not change_paths:
            return self._load(base_paths, self.schema)
        latest_df = changes_df = self._load(
            change_paths, StructType([*self.schema, *_CHANGE_METADATA_SCHEMA])
        )
        if len(change_paths) > 1:
            latest_df = (
                changes_df.groupBy(self.keys)
                .agg(expr("max_by(struct(*), _number) AS last"))
                .select("last.*")
            )
        upserted_df = self._conform(latest_df.filter("NOT _deleted"))
        if not base_paths:
            return upserted_df
        unchanged_df = sparse_join(
            self._load(base_paths, self.schema),
            changes_df.select(self.keys),
            self.keys,
            "left_anti",
        )
        return upserted_df.unionByName(unchanged_df)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(files.escape_glob, paths))

    def _conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        if self.schema is None:
            self.schema = df.schema
        return df.select(*map(quoted, self.schema.names), *extra_cols)

    def _merge_appends(self) -> None:
        def get_level(version: Version) -> int:
            return int(math.log(version.number - version.since + 1, self.compact_after))

        while appends := [
            version for version in self._in_use() if version.kind != _FULL
        ]:
            candidates = list(
                takewhile(
                    lambda version: get_level(version) <= get_level(appends[0]), appends
                )
            )
            if len(candidates) < self.compact_after:
                return
            merged_df = self._load(
                [version.path for version in candidates], self.schema
            )
            self._write(merged_df, _MERGED, candidates[0].label, candidates[-1].since)

    def _write(
        self, df: DataFrame, kind: str, label: str, since: int | None = None
    ) -> None:
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits, '-' and '_', not {label!r}"
            )
        number = next(
            (self._describe(path).number + 1 for path in self._folders("[0-9]*")), 0
        )
        if kind == _CHANGED:
            df = df.withColumn("_number", lit(number).cast(LONG))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        dir_name = f"{number:010d}-{number if since is None else since}-{kind}-{label}"
        writer.parquet(
            f"{self.path}/{number - number % 10_000:010d}/{number - number % 100:010d}/{dir_name}"
        )

    def _folders(
        self, pattern: str, dir_filter: Callable[[int], bool] = lambda _: True
    ) -> Iterator[str]:
        """Yield version paths, newest first, pruning parent directories whose first version number fails `dir_filter`."""

        def list_subdirs(parent_dir: str) -> Iterator[str]:
            subdirs = reversed(files.find(self.spark, parent_dir, "[0-9]*"))
            return (
                path for path in subdirs if dir_filter(int(path.rsplit("/", 1)[-1]))
            )

        for outer_dir in list_subdirs(self.path):
            for inner_dir in list_subdirs(outer_dir):
                yield from reversed(files.find(self.spark, inner_dir, pattern))

    def _newest_first(
        self, dir_filter: Callable[[int], bool] = lambda _: True
    ) -> Iterator[Version]:
        return (
            self._describe(marker.removesuffix("/_SUCCESS"))
            for marker in self._folders("*/_SUCCESS", dir_filter)
        )

    def _in_use(self, max_version: float = math.inf) -> list[Version]:
        """Return the versions that make up the snapshot as of `max_version`, newest first."""
        active_versions = []
        for version in self._newest_first(
            lambda first_version: first_version <= max_version
        ):
            if version.number <= max_version:
                active_versions.append(version)
                max_version = version.since - 1
        return active_versions

    @staticmethod
    def _describe(path: str) -> Version:
        number, since, kind, label = path.rsplit("/", 1)[-1].split("-", 3)
        return Version(int(number), int(since), kind, label, path)
