"""Queries that profile the columns of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perilscope.config import HISTORICAL_PROFILE, MEASURE_COLS
from perilscope.operators import profiling
from perilscope.operators.approximate import compute_damage_quantiles
from perilscope.operators.quality import null_counts_after_imputation
from perilscope.operators.selection import parse_measures, select_events
from perilscope.sources.tables import Tables


def _country_events(tables: Tables) -> DataFrame:
    return tables.events.filter(col("country") == HISTORICAL_PROFILE.country)


def _natural_events(tables: Tables) -> DataFrame:
    return _country_events(tables).filter(
        col("disaster_group") == HISTORICAL_PROFILE.group
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and completeness of each column in the country's raw events."""
    return profiling.profile_schema(_country_events(Tables(spark, data_dir)))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns and parsed measures of the country's events."""
    events_df = parse_measures(_country_events(Tables(spark, data_dir)))
    return profiling.profile_numeric(
        events_df,
        ["start_year", "start_month", "start_day", "magnitude", *MEASURE_COLS],
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts and the most frequent value for each string column of the country's events."""
    return profiling.profile_text(_country_events(Tables(spark, data_dir)))


def null_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column at each stage: natural disasters, selected hazards and cleaned events."""
    tables = Tables(spark, data_dir)
    stage_filters = {
        "natural": "true",
        "hazards": f"disaster_type IN {HISTORICAL_PROFILE.hazards}",
    }
    raw_null_counts_df = profiling.null_counts(_natural_events(tables), stage_filters)
    selected_df = select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    return raw_null_counts_df.unionByName(
        null_counts_after_imputation(selected_df, "clean")
    )


def distinct_hazards_and_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw natural disaster types and the distinct states remaining after cleaning."""
    tables = Tables(spark, data_dir)
    hazards_df = profiling.distinct_values(_natural_events(tables), "disaster_type")
    selected_df = select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    return hazards_df.unionByName(profiling.distinct_values(selected_df, "state"))


def approx_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the full event log."""
    return profiling.profile_distinct(Tables(spark, data_dir).events)


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of worldwide damage per natural hazard and decade."""
    return compute_damage_quantiles(Tables(spark, data_dir).events)
