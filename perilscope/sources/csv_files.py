"""Write and read tables in a CSV format that round-trips losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# By default, Spark also reads quoted empty strings as null. A custom null marker keeps them distinct.
_NULL_MARKER = "\0"


def write_csv(df: DataFrame, path: str, sort_cols: Sequence[Column | str] = ()) -> None:
    """Overwrite a directory with CSV, writing nulls as empty fields and empty strings as `""`.

    With `sort_cols`, the output is a single sorted file, which suits small per-state or per-pair
    results. Otherwise each task writes its own file.
    """
    df = df.repartition(1).sortWithinPartitions(*sort_cols) if sort_cols else df
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_ranked_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with a single CSV sorted by `position`, written as an unnamed index column."""
    data_cols = [name for name in df.columns if name != "position"]
    sorted_df = df.repartition(1).sortWithinPartitions("position")
    indexed_df = sorted_df.select(col("position").alias(""), *data_cols)
    indexed_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. The read fails if a file's header does not match `schema`."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
        enforceSchema=False
    )
    return reader.csv(path, schema)


def read_csv_by_header(
    spark: SparkSession, path: str, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Read the output of `write_csv` or `write_ranked_csv`, dropping any unnamed index column.

    Columns not listed in `column_types` are read as strings.
    """
    header = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, header=False, multiLine=True)
        .first()
        or ()
    )
    schema = StructType(
        [
            StructField(name or _NULL_MARKER, column_types.get(name, StringType()))
            for name in header
        ]
    )
    return read_csv(spark, path, schema).drop(_NULL_MARKER)
