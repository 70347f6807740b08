"""Batch ingestion: quarantine malformed lines and invalid rows along with the rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.operators.quality import flag_rule_violations, count_violations
from perilscope.runtime import run_concurrently, stage
from perilscope.sources.csv_exports import (
    parse_export_lines,
    read_export_lines,
    rejected_lines,
    clear_valid_line_text,
)


def scan_exports(
    spark: SparkSession, exports_path: str, quarantine_path: str
) -> DataFrame:
    """Parse CSV exports, overwrite the quarantine table with the rejected lines, and return all lines."""
    parsed_lines = stage(
        clear_valid_line_text(
            parse_export_lines(read_export_lines(spark, exports_path))
        )
    )
    rejected_lines(parsed_lines).write.parquet(quarantine_path, mode="overwrite")
    return parsed_lines.drop("line_no", "line_text")


def validate_event_log(events: DataFrame, output_dir: str) -> DataFrame:
    """Split raw events into the `accepted` and `quarantine` tables and return the violation counts."""
    spark = events.sparkSession
    flagged_events = flag_rule_violations(events)
    accepted = flagged_events.filter("broken_rules = ''").drop("broken_rules")
    quarantined = flagged_events.filter("broken_rules != ''")
    run_concurrently(
        spark,
        lambda: accepted.write.parquet(f"{output_dir}/accepted", mode="overwrite"),
        lambda: quarantined.write.parquet(f"{output_dir}/quarantine", mode="overwrite"),
    )
    return count_violations(
        spark.read.schema(quarantined.schema).parquet(f"{output_dir}/quarantine")
    )
