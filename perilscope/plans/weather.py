"""Queries on forecasts and station readings."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import BUDGET_PROFILE
from perilscope.operators import forecasts, observations, weather
from perilscope.operators.selection import select_events
from perilscope.runtime import create_scratch_dir
from perilscope.sources.tables import Tables
from perilscope.sources.versioned import VersionedTable


def forecast_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's status and its forecast temperature, rain and wind for the next 24 hours."""
    return forecasts.summarise_fetches(Tables(spark, data_dir).forecasts).distinct()


def forecast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-hour forecast slots of all valid fetches."""
    return forecasts.explode_slots(Tables(spark, data_dir).forecasts)


def state_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest forecast (or the fallback) and its deviation from the seasonal normals."""
    tables = Tables(spark, data_dir)
    return weather.state_weather(tables.states, tables.forecasts).drop("fetched_at")


def daily_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed temperature, rain and wind by city and day."""
    return observations.daily_city_weather(Tables(spark, data_dir).readings)


def seasonal_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed normals by state and calendar month, write them to a versioned table and read it back."""
    normals_df = observations.seasonal_normals(
        daily_city_weather(spark, data_dir), Tables(spark, data_dir).states
    )
    table = VersionedTable(spark, create_scratch_dir(spark, "normals"))
    table.replace(normals_df, "observed")
    return table.read()


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against observed weather, grouped by lead time."""
    tables = Tables(spark, data_dir)
    return observations.error_by_lead(
        observations.compare_forecasts(tables.forecasts, tables.readings)
    )


def weather_before_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather observed at the state capital in the three days up to each event."""
    tables = Tables(spark, data_dir)
    events_df = select_events(tables.events, tables.states, BUDGET_PROFILE)
    return observations.join_pre_event_weather(
        events_df, daily_city_weather(spark, data_dir), tables.states
    )
