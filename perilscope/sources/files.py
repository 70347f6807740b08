"""File system helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def as_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI, for libraries unaware of Spark's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_dir(spark: SparkSession, path: str) -> None:
    """Create a directory, raising `FileExistsError` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory and register it for deletion when the application exits."""
    create_dir(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streaming file sources accept only directories and globs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    parent_dir, separator, file_name = escape_glob(path).rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"


def read_parquet_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a Parquet file's footer on the driver, without launching a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]


def find_file_missing_columns(
    spark: SparkSession, path: str, required: Sequence[str]
) -> tuple[str, list[str]] | None:
    """Return the URI and missing columns of a Parquet file under `path` that lacks required columns, or None.

    Executors read the footers with PyArrow. Files that fail this check, including those on storage
    that PyArrow cannot access, are rechecked on the driver through Hadoop.
    """

    def get_missing_columns(uri: str, file_columns: list[str]) -> list[str]:
        return [
            name
            for name in required
            if name not in file_columns and f"/{name}=" not in uri
        ]

    def needs_recheck(uri: str) -> bool:
        try:
            fs, file_path = FileSystem.from_uri(uri)
            return bool(
                get_missing_columns(uri, pq.read_schema(file_path, filesystem=fs).names)
            )
        except (OSError, pa.ArrowException):
            return True

    def filter_files_to_recheck(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(needs_recheck, batch["uri"].to_pylist()), pa.bool_())
            )

    uris_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS uri")
    )
    recheck_df = uris_df.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        filter_files_to_recheck, uris_df.schema
    )
    for (uri,) in recheck_df.collect():
        if missing := get_missing_columns(uri, read_parquet_column_names(spark, uri)):
            return uri, missing
    return None
