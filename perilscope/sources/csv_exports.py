"""Read CSV exports with varying layouts, resolving columns by name from each file's header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from perilscope.config import AFFECTED_COL, DAMAGE_COL, DEATHS_COL, MEASURE_COLS
from perilscope.functions.building import with_pushdown_barrier, nested_literal
from perilscope.functions.csv_fields import (
    is_well_formed,
    null_if_missing,
    split_fields,
    unquote,
)
from perilscope.functions.numbers import parse_number, parse_whole_number
from perilscope.functions.text import clean_column_name
from perilscope.runtime import broadcast_if_small, materialize, stage
from perilscope.sources.schemas import CSV_LINES_SCHEMA
from perilscope.sources.tables import read_table

# Required export headers, mapped to their output column names.
EXPORT_COLUMNS = {
    "Country": "country",
    "Disaster Group": "disaster_group",
    "Disaster Type": "disaster_type",
    "Location": "location",
    "Start Year": "start_year",
    "Total Damage ('000 US$)": DAMAGE_COL,
    "Total Deaths": DEATHS_COL,
    "Total Affected": AFFECTED_COL,
}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ingested lines if the path ends in `.parquet`; otherwise read CSV files and number their lines.

    Large CSV files are read in blocks, so a line number is the line's index within its block plus the
    line count of the preceding blocks. For CSV input, `file_name` is the file's full path.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, CSV_LINES_SCHEMA)
    lines_df = stage(
        spark.read.text(path).selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "value AS line_text",
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    offsets_df = materialize(
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_id"))
        .select(
            "file_name",
            "block",
            (preceding_line_count - col("first_id")).alias("shift"),
        )
    )
    return lines_df.join(
        broadcast_if_small(offsets_df), ["file_name", "block"]
    ).selectExpr("line_id", "file_name", "line_id + shift AS line_no", "line_text")


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into `headings`, stripping any BOM and skipping empty or malformed headers."""
    header, fields = col("header"), col("fields")
    first_line = regexp_replace(min_by("line_text", "line_id"), r"^\x{FEFF}", "")
    return (
        lines_df.filter("line_no = 0")
        .groupBy("file_name")
        .agg(first_line.alias("header"))
        .withColumn("fields", split_fields(header))
        .filter((header != "") & is_well_formed(header, fields))
        .select("file_name", transform(fields, unquote).alias("headings"))
    )


def normalize_headers(lines_df: DataFrame) -> DataFrame:
    """Map each file's raw column names to normalized names and flag collisions within a file."""
    name_window = Window.partitionBy("file_name", "clean_name")
    return (
        parse_file_headers(lines_df)
        .selectExpr("file_name", "posexplode(headings) AS (place, raw_name)")
        .selectExpr("file_name", "place + 1 AS ordinal", "raw_name")
        .withColumn("clean_name", clean_column_name(col("raw_name")))
        .withColumn("collides", count("*").over(name_window) > 1)
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each data line a `status` and parse `ok` lines into the typed `EXPORT_COLUMNS`.

    `bad_header` marks lines from a file whose header is missing, malformed or incomplete.
    `bad_record` marks lines with malformed quoting or more fields than the header.
    """
    required_headers = nested_literal(list(EXPORT_COLUMNS), "array<string>")
    field_indices = transform(
        required_headers, lambda name: array_position("headings", name).cast("int") - 1
    )
    layouts_df = materialize(
        parse_file_headers(lines_df)
        .select(
            "file_name", size("headings").alias("width"), field_indices.alias("places")
        )
        .filter("array_min(places) >= 0")
    )

    line = col("line_text")
    is_valid = is_well_formed(line, col("fields")) & expr("size(fields) <= width")
    status = (
        when(expr("width IS NULL"), "bad_header")
        .when(is_valid, "ok")
        .otherwise("bad_record")
    )
    columns = list(EXPORT_COLUMNS.values())
    string_cols = {
        name: unquote(expr(f"IF(status = 'ok', get(fields, places[{index}]), NULL)"))
        for index, name in enumerate(columns)
    }
    numeric_cols = {name: parse_number(col(name)) for name in MEASURE_COLS}
    return (
        lines_df.filter("line_no > 0 AND line_text != ''")
        .join(broadcast_if_small(layouts_df), "file_name", "left")
        .withColumn("fields", split_fields(line))
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(string_cols)
        .withColumns({name: null_if_missing(name) for name in columns})
        .withColumns(
            numeric_cols | {"start_year": parse_whole_number(col("start_year"))}
        )
        .select(*CSV_LINES_SCHEMA.names, "status", *columns)
    )


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set `line_text` to null for valid lines to reduce the storage size of parsed lines."""
    return parsed_df.withColumn("line_text", expr("IF(status = 'ok', NULL, line_text)"))


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their file name, line number, raw text and rejection reason."""
    return parsed_df.filter("status != 'ok'").select(
        "file_name", "line_no", "line_text", "status"
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as an event log, using `line_id` as `event_id`."""
    return parsed_df.filter("status = 'ok'").selectExpr(
        "line_id AS event_id", *EXPORT_COLUMNS.values()
    )
