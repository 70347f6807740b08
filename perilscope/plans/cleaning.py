"""Queries that read, validate and clean the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from perilscope.config import (
    BUDGET_PROFILE,
    HISTORICAL_PROFILE,
    MEASURE_COLS,
    PAIR_KEYS,
    CleaningProfile,
)
from perilscope.jobs.intake import scan_exports, validate_event_log
from perilscope.jobs.revisions import EventLog
from perilscope.operators import imputation, quality, selection
from perilscope.operators.ranking import top_n_rows
from perilscope.runtime import materialize, create_scratch_dir
from perilscope.sources.csv_exports import normalize_headers
from perilscope.sources.tables import Tables

_CORE_COLUMNS = ("event_id", *PAIR_KEYS, "start_year", *MEASURE_COLS)


def _clean_core_columns(tables: Tables, profile: CleaningProfile) -> DataFrame:
    return imputation.impute_measures(
        selection.select_events(tables.events, tables.states, profile).select(
            *_CORE_COLUMNS
        )
    )


def scan_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports with varying schemas into typed events, flagging and quarantining malformed lines."""
    quarantine_path = f"{create_scratch_dir(spark, 'exports')}/quarantine"
    return scan_exports(
        spark, Tables(spark, data_dir).path("event_csv_lines"), quarantine_path
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column headers of the CSV exports and flag name collisions."""
    return normalize_headers(Tables(spark, data_dir).csv_lines)


def parse_event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's measures as numbers and count the unparseable values."""
    events_df = Tables(spark, data_dir).events.withColumn(
        "unreadable", selection.count_unparseable_measures()
    )
    return selection.parse_measures(events_df).select(
        "event_id", *MEASURE_COLS, "unreadable"
    )


def tag_event_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed states matched in each event's location, and the highest-priority match."""
    tables = Tables(spark, data_dir)
    return selection.tag_states(tables.events, tables.states).selectExpr(
        "event_id",
        "get(matched_states, 0) AS state",
        "size(matched_states) AS state_count",
        "array_join(matched_states, '|') AS matched_states",
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with the historical profile, assigning states and imputing missing measures."""
    tables = Tables(spark, data_dir)
    return imputation.clean_events(tables.events, tables.states, HISTORICAL_PROFILE)


def budget_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with the budget profile: lenient hazard matching, one state per event, imputed measures."""
    return _clean_core_columns(Tables(spark, data_dir), BUDGET_PROFILE)


def preview_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cleaned events with the lowest IDs as a deterministic spot check."""
    cleaned_df = _clean_core_columns(Tables(spark, data_dir), HISTORICAL_PROFILE)
    return top_n_rows(cleaned_df, 5, [asc_nulls_last(name) for name in _CORE_COLUMNS])


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event log by the data quality rules and return each event's violations."""
    return validate_event_log(
        Tables(spark, data_dir).events, create_scratch_dir(spark, "validation")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and damage removed by each filter in the two cleaning profiles."""
    tables = Tables(spark, data_dir)
    profiles = {"vulnerability": HISTORICAL_PROFILE, "budget": BUDGET_PROFILE}
    return quality.cleaning_funnel(tables.events, tables.states, profiles)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported and imputed measure values per state-hazard pair."""
    tables = Tables(spark, data_dir)
    selected_df = selection.select_events(
        tables.events, tables.states, HISTORICAL_PROFILE
    )
    value_counts_df = materialize(
        imputation.count_measure_values(selected_df, MEASURE_COLS)
    )
    return imputation.audit_imputation(
        imputation.compute_measure_stats(value_counts_df)
    )


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pair's event counts between the historical and budget cleaning profiles."""
    tables = Tables(spark, data_dir)
    return quality.compare_profiles(tables.events, tables.states)


def damage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported damage outliers within each pair, such as values in the wrong unit."""
    tables = Tables(spark, data_dir)
    return quality.find_damage_outliers(
        quality.select_reported_damages(tables.events, tables.states)
    )


def merge_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions (updates, inserts and deletes) into the stored event log and return it."""
    tables = Tables(spark, data_dir)
    event_log = EventLog(spark, create_scratch_dir(spark, "event-log"))
    event_log.load(tables.events)
    event_log.merge(tables.revisions)
    return event_log.read()
