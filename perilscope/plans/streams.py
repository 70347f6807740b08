"""Queries that run a streaming job over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.runtime import create_scratch_dir
from perilscope.sources.tables import Tables
from perilscope.streaming.events import EventIntake, OccurrenceRates, RevisionStatus
from perilscope.streaming.forecasts import (
    BudgetRefresh,
    FeedHealth,
    StateWeather,
    WeatherAlerts,
)
from perilscope.streaming.readings import HeavyRainfall


def stream_event_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate event records, returning each with its cleaning outcome."""
    tables = Tables(spark, data_dir)
    job = EventIntake(spark, create_scratch_dir(spark, "intake"), tables.states)
    return job.catch_up(tables.path("disaster_events"))


def stream_occurrence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate and annual occurrence probability per state-hazard pair."""
    tables = Tables(spark, data_dir)
    job = OccurrenceRates(spark, create_scratch_dir(spark, "rates"), tables.states)
    return job.catch_up(tables.path("disaster_events"))


def stream_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each revised event."""
    job = RevisionStatus(spark, create_scratch_dir(spark, "revisions"))
    return job.catch_up(Tables(spark, data_dir).path("event_revisions"))


def stream_state_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's current forecast and weather anomalies."""
    tables = Tables(spark, data_dir)
    job = StateWeather(spark, create_scratch_dir(spark, "weather"), tables.states)
    return job.catch_up(tables.path("forecast_payloads"))


def stream_budget_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget refreshed with the latest forecasts."""
    tables = Tables(spark, data_dir)
    job = BudgetRefresh(
        spark, create_scratch_dir(spark, "live-budget"), tables.states, tables.events
    )
    return job.catch_up(tables.path("forecast_payloads"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed fetches per city and day."""
    job = FeedHealth(spark, create_scratch_dir(spark, "feed-health"))
    return job.catch_up(Tables(spark, data_dir).path("forecast_payloads"))


def stream_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of severe weather forecasts per state and hazard."""
    tables = Tables(spark, data_dir)
    job = WeatherAlerts(spark, create_scratch_dir(spark, "alerts"), tables.states)
    return job.catch_up(tables.path("forecast_payloads"))


def stream_rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 24-hour windows of heavy rainfall at each station."""
    job = HeavyRainfall(spark, create_scratch_dir(spark, "rainfall"))
    return job.catch_up(Tables(spark, data_dir).path("weather_readings"))
