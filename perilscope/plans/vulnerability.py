"""Queries for historical vulnerability scores and the reports derived from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import AFFECTED_COL, DAMAGE_COL, DEATHS_COL, HISTORICAL_PROFILE
from perilscope.jobs.deliveries import IncrementalScores
from perilscope.jobs.historical import run_historical, score_countries
from perilscope.operators import baseline, reports, vulnerability
from perilscope.operators.selection import select_events
from perilscope.runtime import create_scratch_dir
from perilscope.sources.tables import Tables

# Maps each delivery ID to the `entered_at` predicate that selects its batch of the event log.
DELIVERY_FILTERS = {
    "1": "entered_at IS NULL OR entered_at < '2016-01-01'",
    "2": "entered_at >= '2016-01-01' AND entered_at < '2024-01-01'",
    "3": "entered_at >= '2024-01-01'",
}


def _select_historical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return select_events(tables.events, tables.states, HISTORICAL_PROFILE)


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per state, hazard and year."""
    return baseline.count_events_per_year(_select_historical_events(spark, data_dir))


def historical_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical impact, frequency, scores, vulnerability index and rank per state-hazard pair."""
    return vulnerability.score_vulnerability(
        baseline.compute_pair_baseline(_select_historical_events(spark, data_dir))
    )


def vulnerability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical job and return the scores read back from its published output."""
    table_path = Tables(spark, data_dir).path
    output_dir = create_scratch_dir(spark, "historical")
    return run_historical(
        spark, table_path("disaster_events"), table_path("listed_states"), output_dir
    )


def vulnerability_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores for every country with listed states, scaling and ranking within each country."""
    tables = Tables(spark, data_dir)
    return score_countries(
        tables.events, tables.states, f"{create_scratch_dir(spark, 'countries')}/scores"
    )


def incremental_baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each delivery in `DELIVERY_FILTERS` incrementally and return a snapshot of the scores after each."""
    tables = Tables(spark, data_dir)
    job = IncrementalScores(
        spark, create_scratch_dir(spark, "deliveries"), tables.states
    )
    for delivery_id, condition in DELIVERY_FILTERS.items():
        job.apply(delivery_id, tables.events.filter(condition))
    snapshots = (
        job.scores.read(as_of=delivery_id).selectExpr(f"{delivery_id} AS delivery", "*")
        for delivery_id in DELIVERY_FILTERS
    )
    return reduce(lambda acc, df: acc.union(df), snapshots)


def vulnerability_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each pair's index and rank across twelve weight combinations."""
    return vulnerability.weight_sensitivity(historical_baseline(spark, data_dir))


def drop_ranked_pair(
    spark: SparkSession, data_dir: str, position: int = 12
) -> DataFrame:
    """Return the scores excluding the pair at the given ranking position."""
    scores_df = historical_baseline(spark, data_dir).select(
        *vulnerability.SCORE_COLUMNS
    )
    return vulnerability.withhold_position(scores_df, position)


def most_vulnerable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the highest vulnerability index."""
    return reports.most_vulnerable(historical_baseline(spark, data_dir))


def least_vulnerable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pairs with the lowest vulnerability index."""
    return reports.least_vulnerable(historical_baseline(spark, data_dir))


def total_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by total risk across all hazards."""
    return reports.total_risk_by_state(historical_baseline(spark, data_dir))


def top_hazard_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hazards to which each state is most vulnerable."""
    return reports.top_hazard_per_state(historical_baseline(spark, data_dir))


def vulnerability_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair as high, medium or low historical risk."""
    return reports.vulnerability_tier(historical_baseline(spark, data_dir))


def percent_of_state_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hazard's percentage of its state's total risk."""
    return reports.percent_of_state_risk(historical_baseline(spark, data_dir))


def most_frequent_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by event frequency."""
    return reports.most_frequent_hazards(
        baseline.compute_event_frequency(_select_historical_events(spark, data_dir))
    )


def financial_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by typical damage per event."""
    return reports.financial_exposure(
        baseline.compute_pair_baseline(
            _select_historical_events(spark, data_dir), [DAMAGE_COL]
        )
    )


def human_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by typical deaths per event."""
    return reports.human_impact(
        baseline.compute_pair_baseline(
            _select_historical_events(spark, data_dir), [DEATHS_COL, AFFECTED_COL]
        )
    )


def rolling_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaned event, compute a rolling count over the last five events of its pair."""
    return reports.rolling_event_count(_select_historical_events(spark, data_dir))


def rolling_calendar_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaned event, count its pair's events in the same year and the four preceding years."""
    return reports.rolling_event_count(
        _select_historical_events(spark, data_dir), by_years=True
    )
