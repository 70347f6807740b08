"""Streaming jobs for weather station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from perilscope.functions.numbers import finite
from perilscope.sources.schemas import (
    DOUBLE,
    LONG,
    READINGS_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from perilscope.sources.versioned import VersionedTable
from perilscope.streaming.base import StreamJob, deduplicate_stream

HEAVY_RAIN_SCHEMA = build_schema(
    station_id=LONG, period_start=TIMESTAMP, reading_count=LONG, total_rain_24h=DOUBLE
)

# A span covers the slots of all sliding windows that start within four days, so spans overlap by 18 hours.
# These constants determine the state layout: changing them breaks compatibility with existing checkpoints.
_SLOT_HOURS = 6
_SLOTS_PER_WINDOW = 4
_WINDOWS_PER_SPAN = 16
_SLOTS_PER_SPAN = _WINDOWS_PER_SPAN + _SLOTS_PER_WINDOW - 1


class HeavyRainfall(StreamJob):
    """Track the 24-hour windows, sliding every six hours, in which a station's rainfall reached `threshold` mm."""

    source_schema = READINGS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = 40.0
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.periods = VersionedTable(
            spark,
            f"{folder}/heavy_rain",
            HEAVY_RAIN_SCHEMA,
            keys=("station_id", "period_start"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(finite(col("rain_3h")).isNotNull())
        readings_df = deduplicate_stream(
            valid_df.select("reading_id", "station_id", "observed_at", "rain_3h"),
            "reading_id",
        )
        windows_df = _aggregate_windows(_aggregate_spans(readings_df))
        # Only a negative reading can remove a window from the table. In spans without one, a window
        # well below the threshold was never written, so it needs no delete.
        candidates_df = windows_df.filter(
            (col("rain") >= self.threshold - 0.01) | col("has_negative")
        )
        # Round to nine decimals first to remove floating-point error that depends on summation order.
        return candidates_df.withColumn(
            "total_rain_24h", expr("bround(round(rain, 9), 2)")
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        self.periods.upsert(
            batch, label, delete_where=col("total_rain_24h") < self.threshold
        )

    def result(self) -> DataFrame:
        return self.periods.read()


def _aggregate_spans(readings_df: DataFrame) -> DataFrame:
    """Aggregate to one row per station and span, with each slot's count and rainfall pivoted into columns.

    Every reading falls in four sliding windows but usually in only one span, which greatly reduces
    shuffle and state size. Row size is constant regardless of how often a station reports.
    """
    span = window(
        "observed_at",
        _slots_to_duration(_SLOTS_PER_SPAN),
        _slots_to_duration(_WINDOWS_PER_SPAN),
    )
    slotted_df = readings_df.withColumn("span_start", span.start).withColumn(
        "slot", expr(f"(observed_at - span_start) DIV INTERVAL {_slots_to_duration(1)}")
    )
    agg_exprs = [expr("bool_or(rain_3h < 0) AS has_negative")]
    for slot in range(_SLOTS_PER_SPAN):
        agg_exprs.append(expr(f"count_if(slot = {slot}) AS count_{slot}"))
        agg_exprs.append(expr(f"sum(IF(slot = {slot}, rain_3h, 0)) AS rain_{slot}"))
    return slotted_df.groupBy("station_id", "span_start").agg(*agg_exprs)


def _aggregate_windows(spans_df: DataFrame) -> DataFrame:
    """Sum the slot columns from `_aggregate_spans` into one row per non-empty sliding window."""

    def build_window_sql(first_slot: int) -> str:
        slots = range(first_slot, first_slot + _SLOTS_PER_WINDOW)
        count_sql, rain_sql = (
            " + ".join(f"{prefix}_{slot}" for slot in slots)
            for prefix in ("count", "rain")
        )
        return f"span_start + INTERVAL {_slots_to_duration(first_slot)}, {count_sql}, {rain_sql}"

    stack_args = ", ".join(map(build_window_sql, range(_WINDOWS_PER_SPAN)))
    return spans_df.selectExpr(
        "station_id",
        "has_negative",
        f"stack({_WINDOWS_PER_SPAN}, {stack_args}) AS (period_start, reading_count, rain)",
    ).filter("reading_count > 0")


def _slots_to_duration(num_slots: int) -> str:
    return f"{num_slots * _SLOT_HOURS} hours"
