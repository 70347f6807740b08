"""Queries that aggregate historical event losses."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import BUDGET_PROFILE, HISTORICAL_PROFILE
from perilscope.operators import losses
from perilscope.operators.selection import select_events
from perilscope.operators.weather import state_weather
from perilscope.sources.tables import Tables


def apportion_multi_state_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impact per state-hazard pair, splitting each event equally among its matched states."""
    tables = Tables(spark, data_dir)
    return losses.apportion_losses(
        select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    )


def rolling_five_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's event count and damage over a rolling window of five calendar years."""
    tables = Tables(spark, data_dir)
    return losses.rolling_totals(
        select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    )


def loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and losses by every combination of state, hazard and decade."""
    tables = Tables(spark, data_dir)
    return losses.loss_rollup(
        select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    )


def annual_loss_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's empirical annual loss exceedance curve."""
    tables = Tables(spark, data_dir)
    return losses.loss_exceedance(
        select_events(tables.events, tables.states, BUDGET_PROFILE)
    )


def reserve_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair's recommended budget would have covered its annual losses."""
    tables = Tables(spark, data_dir)
    selected_df = select_events(tables.events, tables.states, BUDGET_PROFILE)
    return losses.reserve_adequacy(
        selected_df, state_weather(tables.states, tables.forecasts)
    )
