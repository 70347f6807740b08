"""Shared building blocks for streaming jobs: file source, checkpointing and deduplication.

Records in these feeds can arrive years late and must still be processed, so no job sets a watermark.
State is kept on disk in RocksDB unless the session configures another state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from perilscope.sources.tables import stream_table

DEFAULT_FILES_PER_BATCH = 10_000

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONF_LOCK = Lock()


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each combination of `keys`, no matter how late its duplicates arrive.

    A streaming `dropDuplicates` shuffles every row, so all duplicates of a hot key would land in one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes. Lost partitions are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this context, and restore the session config on exit."""
    with _CONF_LOCK, ExitStack() as exit_stack:
        for key, value in _STATE_STORE_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                exit_stack.callback(spark.conf.unset, key)
        yield


class StreamJob(ABC):
    """Base class for jobs that stream incoming Parquet files into tables under `folder`.

    The checkpoint is stored in the same folder, so a new job on that folder resumes where the previous
    one stopped. The last micro-batch may be replayed on restart, so `publish` must be idempotent.
    A file that is missing a required column fails the job before any of that micro-batch is published.
    """

    source_schema: StructType
    required_columns: Sequence[str] | None = None
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Initialize the output tables before any data arrives."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def publish(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of `transform`'s output to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def start(
        self,
        source: str,
        trigger_interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Stream from `source` at a trigger interval such as `1 minute`, or with `availableNow` if none is given."""
        self.prepare()
        stream_df = stream_table(
            self.spark,
            source,
            self.source_schema,
            files_per_batch,
            self.required_columns,
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.publish(batch, f"batch{batch_id}")
            )
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(
        self, source: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> DataFrame:
        """Process all files that have arrived since the last run, stop, and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()
