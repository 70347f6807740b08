"""Queries for location resolution, duplicate detection and shared-risk regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perilscope.config import HISTORICAL_PROFILE
from perilscope.operators import linkage, locations
from perilscope.operators.hierarchy import parse_locations
from perilscope.operators.selection import (
    filter_by_labels,
    parse_measures,
    select_events,
    filter_unmatched_events,
)
from perilscope.operators.vulnerability import score_districts
from perilscope.sources.tables import Tables


def resolve_unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unmatched events to their most likely state using district and former state names."""
    tables = Tables(spark, data_dir)
    return locations.resolve_by_gazetteer(
        filter_unmatched_events(tables.events, tables.states),
        tables.states,
        tables.places,
    )


def misspelled_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate aliases: phrases in unmatched locations at edit distance 1 from a state name."""
    tables = Tables(spark, data_dir)
    return locations.find_misspelled_states(
        filter_unmatched_events(tables.events, tables.states), tables.states
    )


def approx_frequent_unmatched_locations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find location strings that account for at least 0.5% of the country's unmatched events."""
    tables = Tables(spark, data_dir)
    country_filter = col("country") == HISTORICAL_PROFILE.country
    return locations.find_frequent_locations(
        filter_unmatched_events(
            tables.events.filter(country_filter), tables.states.filter(country_filter)
        )
    )


def parse_location_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's location into district and state entries."""
    tables = Tables(spark, data_dir)
    events_df = tables.events.select("event_id", "country", "location")
    return parse_locations(events_df, tables.states, tables.places).drop("location")


def district_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vulnerability scores per district and hazard, ranked within each state."""
    tables = Tables(spark, data_dir)
    events_df = parse_measures(filter_by_labels(tables.events, HISTORICAL_PROFILE))
    return score_districts(parse_locations(events_df, tables.states, tables.places))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event IDs that are duplicate reports of the same disaster."""
    tables = Tables(spark, data_dir)
    return linkage.find_duplicate_groups(tables.events, tables.states)


def shared_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group states into regions whose reserves are exposed to the same disasters."""
    tables = Tables(spark, data_dir)
    return linkage.find_shared_risk_regions(
        select_events(tables.events, tables.states, HISTORICAL_PROFILE)
    )
