"""Queries that fit statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import BUDGET_PROFILE
from perilscope.jobs.training import evaluate_occurrence_model, train_damage_model
from perilscope.models.amplifier import fit_weather_amplifiers
from perilscope.models.bias import fit_temperature_corrections
from perilscope.models.clusters import cluster_risk_profiles
from perilscope.models.factors import fit_damage_factors
from perilscope.models.tail import fit_damage_tails
from perilscope.models.trend import fit_frequency_trends
from perilscope.operators.baseline import count_events_per_year
from perilscope.operators.observations import compare_forecasts, daily_city_weather
from perilscope.operators.quality import select_reported_damages
from perilscope.operators.selection import select_events
from perilscope.plans.vulnerability import historical_baseline
from perilscope.runtime import create_scratch_dir
from perilscope.sources.tables import Tables

FIRST_FORECAST_TEST_DAY = date(2026, 2, 22)


def _select_budget_events(tables: Tables) -> DataFrame:
    return select_events(tables.events, tables.states, BUDGET_PROFILE)


def state_hazard_damage_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate damage per event from state and hazard factors, including pairs with no reported damage."""
    tables = Tables(spark, data_dir)
    return fit_damage_factors(select_reported_damages(tables.events, tables.states))


def damage_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the damage model and predict each event's damage from its other features."""
    tables = Tables(spark, data_dir)
    return train_damage_model(
        tables.events, tables.states, create_scratch_dir(spark, "damage-model")
    )


def frequency_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's annual growth in event frequency and project next year's rate."""
    return fit_frequency_trends(
        count_events_per_year(_select_budget_events(Tables(spark, data_dir)))
    )


def occurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's occurrence probabilities with the budget's for each pair over ten test years."""
    tables = Tables(spark, data_dir)
    return evaluate_occurrence_model(
        tables.events, tables.states, create_scratch_dir(spark, "occurrence-model")
    )


def weather_amplifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much severe weather increases the event rate of each weather-driven hazard."""
    tables = Tables(spark, data_dir)
    return fit_weather_amplifiers(
        _select_budget_events(tables),
        daily_city_weather(tables.readings),
        tables.states,
    )


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature bias correction per city and report its error on later, held-out forecasts."""
    tables = Tables(spark, data_dir)
    return fit_temperature_corrections(
        compare_forecasts(tables.forecasts, tables.readings), FIRST_FORECAST_TEST_DAY
    )


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into four risk profiles, which distinguish rare but severe pairs even if their index is 0."""
    return cluster_risk_profiles(historical_baseline(spark, data_dir))


def extreme_loss_tail_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tail of each hazard's damage distribution and estimate the damage of a 1-in-1,000 event."""
    tables = Tables(spark, data_dir)
    return fit_damage_tails(select_reported_damages(tables.events, tables.states))
