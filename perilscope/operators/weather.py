"""Compute each state's weather anomalies relative to its seasonal normals."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from perilscope.config import DEFAULT_FALLBACK, FallbackWeather
from perilscope.functions.numbers import clip
from perilscope.operators.forecasts import (
    latest_forecasts,
    latest_fetch_per_city,
    summarise_fetches,
)
from perilscope.runtime import broadcast_if_small

WEATHER_COLUMNS = ("avg_temp", "total_rain_24h", "avg_wind")

# Maps each anomaly column to its (value, normal, range) input columns.
ANOMALIES = {
    "rain_anomaly": ("total_rain_24h", "normal_rain", "rain_range"),
    "temp_anomaly": ("avg_temp", "normal_temp", "temp_range"),
    "wind_anomaly": ("avg_wind", "normal_wind", "wind_range"),
}

# Maps each weather-driven hazard to its anomaly column. Other hazards are unaffected by weather.
WEATHER_HAZARDS = {
    "flood": "rain_anomaly",
    "extreme temperature": "temp_anomaly",
    "storm": "wind_anomaly",
}
HAZARD_ANOMALY_COLUMNS = WEATHER_HAZARDS | {"cyclone": "wind_anomaly"}


def with_anomalies(weather_df: DataFrame) -> DataFrame:
    """Add anomaly columns, computed as (value - normal) / range and clipped to 0..1.

    An anomaly is null unless its normal is finite and its range is finite and positive.
    """

    def compute_anomaly(value_col: str, normal_col: str, range_col: str) -> Column:
        is_valid = f"{range_col} > 0 AND greatest({range_col}, abs({normal_col})) < double('inf')"
        return expr(f"IF({is_valid}, ({value_col} - {normal_col}) / {range_col}, NULL)")

    return weather_df.withColumns(
        {
            name: clip(compute_anomaly(*cols), 0.0, 1.0)
            for name, cols in ANOMALIES.items()
        }
    )


def with_fallback(weather_df: DataFrame, fallback: FallbackWeather) -> DataFrame:
    """Fill null weather values with the fallback values."""
    return weather_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in asdict(fallback).items()}
    )


def weather_from_summaries(
    states_df: DataFrame,
    summaries_df: DataFrame,
    fallback: FallbackWeather = DEFAULT_FALLBACK,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join states to fetch summaries on capital city and `extra_keys`, apply the fallback and add anomalies."""
    weather_df = with_anomalies(
        with_fallback(
            states_df.join(summaries_df, ["city", *extra_keys], "left"), fallback
        )
    )
    return weather_df.selectExpr(
        *extra_keys,
        "state",
        "fetch_id",
        "fetched_at",
        "NOT status <=> 'ok' AS is_fallback",
        *WEATHER_COLUMNS,
        *ANOMALIES,
    )


def state_weather(
    states_df: DataFrame,
    fetches_df: DataFrame,
    fallback: FallbackWeather = DEFAULT_FALLBACK,
) -> DataFrame:
    """Return each state's weather from its latest fetch. If that is invalid, use the fallback, not an older fetch."""
    return weather_from_summaries(
        states_df, latest_forecasts(fetches_df, states_df), fallback
    )


def last_usable_weather(states_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Like `state_weather`, but use each capital's latest valid fetch and fall back only if it has none."""
    capital_fetches_df = fetches_df.join(
        broadcast_if_small(states_df.select("city")), "city", "left_semi"
    )
    valid_df = summarise_fetches(capital_fetches_df).filter("status = 'ok'")
    return weather_from_summaries(states_df, latest_fetch_per_city(valid_df))


def weather_severity() -> Column:
    """Return the anomaly for each row's `disaster_type`, or 0 if the hazard is not weather-driven."""
    when_clauses = " ".join(
        f"WHEN '{hazard}' THEN {anomaly_col}"
        for hazard, anomaly_col in HAZARD_ANOMALY_COLUMNS.items()
    )
    return expr(f"CASE lower(disaster_type) {when_clauses} ELSE 0D END")


def severity_by_hazard(weather_df: DataFrame) -> DataFrame:
    """Expand each row of weather and normals into one row per weather-driven hazard, with its `severity`."""
    stack_args = ", ".join(
        f"'{hazard}', {anomaly_col}" for hazard, anomaly_col in WEATHER_HAZARDS.items()
    )
    return with_anomalies(weather_df).selectExpr(
        "*", f"stack({len(WEATHER_HAZARDS)}, {stack_args}) AS (disaster_type, severity)"
    )
