"""Readers for the input tables."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv
from pyspark.sql.types import StructField, StructType

from perilscope.functions.building import with_pushdown_barrier, quoted
from perilscope.functions.csv_fields import null_if_missing
from perilscope.functions.numbers import parse_number, parse_whole_number
from perilscope.functions.text import snake_case
from perilscope.runtime import broadcast_if_small, stage
from perilscope.sources import files, schemas
from perilscope.sources.csv_records import read_records

# Per-type sentinels that never occur in real data. The Parquet reader fills them in for missing columns.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'<absent column 5f0c9a7e>'",
    schemas.INT: "-2147480001",
    schemas.LONG: "-9223372036854770001L",
    schemas.DOUBLE: "-1.23456789E300D",
    schemas.TIMESTAMP: "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet with the declared column types, keeping any extra columns with their stored types.

    Spark would silently fill a missing declared column with nulls, so every file is first validated
    against `required` (all declared columns by default).
    """
    required = schema.names if required is None else required
    declared_df = spark.read.schema(schema).parquet(path)
    uris = declared_df._jdf.inputFiles()
    if len(uris) > 1 and (
        invalid_file := files.find_file_missing_columns(spark, path, required)
    ):
        raise schemas.MissingColumnsError(*invalid_file)
    if uris and files.read_parquet_column_names(spark, uris[0]) == schema.names:
        return declared_df
    inferred_df = spark.read.parquet(path)
    schemas.require_columns(inferred_df, required, path)
    fields = [
        schema[field.name] if field.name in schema.names else field
        for field in inferred_df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet files as a stream with the declared schema.

    A micro-batch fails, reporting the file path, if it reads a `required` column (any declared column by
    default) that a file is missing. The check runs during the scan, so no file is listed or opened twice.
    """
    fields, select_exprs = [], []
    for field in schema:
        name = select_expr = quoted(field.name)
        if required is None or field.name in required:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType]
            field = StructField(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            error_expr = f"raise_error(_metadata.file_path || ' lacks the required column {field.name}')"
            select_expr = f"IF({name} = {sentinel}, {error_expr}, {name}) AS {name}"
        fields.append(field)
        select_exprs.append(select_expr)
    reader = spark.readStream.schema(StructType(fields)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(files.as_stream_source(spark, path)).selectExpr(*select_exprs)


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as an event log, converting column names to snake_case.

    `path` is a file, directory or glob. Large files are read in parallel and newlines inside quoted
    fields are preserved. Raises `ValueError` if the files have different headers.
    """
    schema_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    column_names = [snake_case(raw_name) for raw_name in schema_df.columns]
    if duplicate_names := sorted(
        name for name, count in Counter(column_names).items() if count > 1
    ):
        raise ValueError(
            f"Several headings of {path} have the same clean name: {duplicate_names}"
        )
    schema_df = schema_df.toDF(*column_names)
    schemas.require_columns(schema_df, schemas.REQUIRED_EVENT_COLUMNS, path)

    fields = with_pushdown_barrier(
        from_csv("text", schema_df.schema.toDDL(), {"escape": '"'})
    ).alias("fields")
    records_df = read_records(spark, path)
    headers_df = stage(
        records_df.groupBy("file")
        .agg(expr("min(struct(place, text)) AS first"))
        .select("first.*")
    )
    if headers_df.select(fields).distinct().count() > 1:
        raise ValueError(f"The files of {path} have different headers")
    parsed_df = records_df.join(
        broadcast_if_small(headers_df.select("place")), "place", "left_anti"
    ).select(fields)
    events_df = parsed_df.select("fields.*").withColumns(
        {name: null_if_missing(name) for name in column_names}
    )

    typed_cols = {
        "event_id": col("event_id").try_cast("long"),
        "start_year": parse_whole_number(col("start_year")),
        "start_month": parse_whole_number(col("start_month")),
        "start_day": parse_whole_number(col("start_day")),
        "magnitude": parse_number(col("magnitude")),
        "entered_at": col("entered_at").try_cast("timestamp_ntz"),
    }
    return events_df.withColumns(
        {name: typed_cols[name] for name in column_names if name in typed_cols}
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log from Parquet, or from CSV if the path ends in `.csv`."""
    if path.lower().endswith(".csv"):
        return read_event_csv(spark, path)
    return read_table(
        spark, path, schemas.EVENTS_SCHEMA, schemas.REQUIRED_EVENT_COLUMNS
    )


@dataclass(frozen=True)
class Tables:
    """Lazily loaded input tables, each stored as `<name>.parquet` under `folder`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def events(self) -> DataFrame:
        """The raw disaster event log."""
        return read_events(self.spark, self.path("disaster_events"))

    @cached_property
    def states(self) -> DataFrame:
        """The listed states with their capitals and weather normals."""
        return read_table(self.spark, self.path("listed_states"), schemas.STATES_SCHEMA)

    @cached_property
    def places(self) -> DataFrame:
        """The gazetteer of districts and former state names."""
        return read_table(self.spark, self.path("place_names"), schemas.PLACES_SCHEMA)

    @cached_property
    def forecasts(self) -> DataFrame:
        """Raw responses from the forecast API."""
        return read_table(
            self.spark, self.path("forecast_payloads"), schemas.FORECASTS_SCHEMA
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Weather station readings."""
        return read_table(
            self.spark, self.path("weather_readings"), schemas.READINGS_SCHEMA
        )

    @cached_property
    def revisions(self) -> DataFrame:
        """The change log of event inserts, updates and deletes."""
        return read_table(
            self.spark, self.path("event_revisions"), schemas.REVISIONS_SCHEMA
        )

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Raw CSV event exports, ingested as one row per line."""
        return read_table(
            self.spark, self.path("event_csv_lines"), schemas.CSV_LINES_SCHEMA
        )
