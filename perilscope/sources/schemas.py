"""Declared schemas of the input and result tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from perilscope.config import VULNERABILITY_INDEX_COL, MEASURE_COLS, RAW_MEASURE_COLS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Event log column types, excluding `event_id`.
EVENT_FIELD_TYPES = {
    "country": TEXT,
    "disaster_group": TEXT,
    "disaster_type": TEXT,
    "disaster_subtype": TEXT,
    "location": TEXT,
    "start_year": INT,
    "start_month": INT,
    "start_day": INT,
    "magnitude": DOUBLE,
    "total_deaths": TEXT,
    "total_affected": TEXT,
    "total_damage_000_us": TEXT,
    "entered_at": TIMESTAMP,
}
EVENTS_SCHEMA = build_schema(event_id=LONG, **EVENT_FIELD_TYPES)

# Columns required by both the vulnerability and budget jobs.
EVENT_LABEL_COLUMNS = ("country", "disaster_group", "disaster_type", "location")
REQUIRED_EVENT_COLUMNS = (*EVENT_LABEL_COLUMNS, "start_year", *RAW_MEASURE_COLS)

REVISIONS_SCHEMA = build_schema(
    revision_id=LONG,
    event_id=LONG,
    change_kind=TEXT,
    revised_at=TIMESTAMP,
    **EVENT_FIELD_TYPES,
)
CSV_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
)
STATES_SCHEMA = build_schema(
    state=TEXT,
    match_priority=LONG,
    country=TEXT,
    city=TEXT,
    normal_rain=DOUBLE,
    normal_temp=DOUBLE,
    normal_wind=DOUBLE,
    rain_range=DOUBLE,
    temp_range=DOUBLE,
    wind_range=DOUBLE,
)
PLACES_SCHEMA = build_schema(
    place_id=LONG, place_name=TEXT, place_kind=TEXT, state=TEXT
)
FORECASTS_SCHEMA = build_schema(
    fetch_id=LONG, city=TEXT, fetched_at=TIMESTAMP, http_status=INT, payload=TEXT
)
READINGS_SCHEMA = build_schema(
    reading_id=LONG,
    station_id=LONG,
    city=TEXT,
    observed_at=TIMESTAMP,
    temp_c=DOUBLE,
    rain_3h=DOUBLE,
    wind_speed=DOUBLE,
    received_at=TIMESTAMP,
)

# Column types for the four published result tables.
RESULT_TYPES = {
    "event_id": LONG,
    **EVENT_FIELD_TYPES,
    "total_events": LONG,
    **dict.fromkeys(("state", "risk_tier", "last_updated"), TEXT),
    **dict.fromkeys(MEASURE_COLS, DOUBLE),
    **dict.fromkeys(
        (
            "avg_damage",
            "median_damage",
            "avg_deaths",
            "avg_affected",
            "avg_events_per_year",
        ),
        DOUBLE,
    ),
    **dict.fromkeys(
        (
            "damage_score",
            "deaths_score",
            "affected_score",
            "frequency_score",
            VULNERABILITY_INDEX_COL,
            "risk_rank",
        ),
        DOUBLE,
    ),
    **dict.fromkeys(
        ("financial_vulnerability", "human_vulnerability", "base_vulnerability"), DOUBLE
    ),
    **dict.fromkeys(("poisson_prob", "weather_severity", "composite_prob"), DOUBLE),
    **dict.fromkeys(
        ("average_annual_loss", "recommended_budget", "priority_score"), DOUBLE
    ),
}


def cast_result_types(df: DataFrame) -> DataFrame:
    """Cast result columns to their declared types. Undeclared pass-through columns keep their input types."""
    return df.to(
        build_schema(
            **{
                field.name: RESULT_TYPES.get(field.name, field.dataType)
                for field in df.schema
            }
        )
    )


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]) -> None:
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` for `source` if `df` is missing any required columns."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(source, missing)
