"""Queries that compute, publish and backtest the budget and run what-if scenarios."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import BUDGET_PROFILE, DAMAGE_COL, MEASURE_COLS, PAIR_KEYS
from perilscope.jobs import reporting
from perilscope.jobs.budget import run_budget
from perilscope.jobs.historical import run_historical
from perilscope.jobs.history import BudgetHistory, TierHistory
from perilscope.jobs.refresh import run_full_refresh
from perilscope.operators import backtest, budget, reports, scenarios
from perilscope.operators.approximate import compute_approximate_baseline
from perilscope.operators.baseline import (
    count_events_per_year,
    compute_occurrence_rates,
    compute_pair_baseline,
    with_poisson_rate,
)
from perilscope.operators.late_entry import project_late_entries
from perilscope.operators.linkage import find_duplicate_groups, deduplicate_disasters
from perilscope.operators.observations import daily_city_weather, seasonal_normals
from perilscope.operators.pooling import pooled_reserves
from perilscope.operators.revisions import apply_revisions
from perilscope.operators.selection import select_events
from perilscope.operators.weather import last_usable_weather, state_weather
from perilscope.runtime import run_concurrently, create_scratch_dir
from perilscope.sources.databases import CatalogDatabase
from perilscope.sources.tables import Tables

_REPORT_COLUMNS = """
    report_name position state disaster_type start_year rolling_5yr_events hazard_rank risks risk_tier total_state_risk
    historical_vulnerability_index percent_of_state_risk avg_events_per_year avg_damage avg_deaths avg_affected
    total_required_budget avg_occurrence_probability recommended_budget
""".split()


def _select_budget_events(tables: Tables) -> DataFrame:
    return select_events(tables.events, tables.states, BUDGET_PROFILE)


def _baseline_and_weather(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = Tables(spark, data_dir)
    return budget.compute_baseline_and_weather(
        tables.events, tables.states, tables.forecasts
    )


def _build_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.recommend_budget(*_baseline_and_weather(spark, data_dir))


def _create_temp_outputs(
    spark: SparkSession, prefix: str
) -> tuple[str, CatalogDatabase]:
    scratch_dir = create_scratch_dir(spark, prefix)
    return f"{scratch_dir}/files", CatalogDatabase(
        spark, f"{prefix}_{uuid.uuid4().hex}", f"{scratch_dir}/tables"
    )


def budget_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical impact, frequency and annual occurrence probability per state-hazard pair."""
    tables = Tables(spark, data_dir)
    return budget.compute_budget_baseline(
        tables.events, tables.states, measures=MEASURE_COLS
    )


def composite_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's historical occurrence probability, adjusted upward for forecast severity."""
    tables = Tables(spark, data_dir)
    pairs_df = budget.with_weather(
        compute_occurrence_rates(_select_budget_events(tables)),
        state_weather(tables.states, tables.forecasts),
    )
    return budget.with_composite_probability(pairs_df).select(
        *PAIR_KEYS, "poisson_prob", "weather_severity", "composite_prob"
    )


def annual_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reserve with its components: loss scenarios, average annual loss and risk load."""
    return budget.with_reserve(
        budget.with_weather(*_baseline_and_weather(spark, data_dir))
    ).select(
        *PAIR_KEYS,
        "loss_low",
        "loss_medium",
        "loss_high",
        "expected_damage",
        "average_annual_loss",
        "risk_load_factor",
        "recommended_budget",
    )


def budget_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the budget job, publish its outputs and return the ranked reserves with their risk tiers."""
    input_paths = map(
        Tables(spark, data_dir).path,
        ("disaster_events", "listed_states", "forecast_payloads"),
    )
    return run_budget(
        spark, *input_paths, *_create_temp_outputs(spark, "budget")
    ).budget


def state_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reserves and mean occurrence probability by state."""
    return reports.state_budget_summary(_build_budget(spark, data_dir))


def high_priority_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget rows in the high and critical risk tiers."""
    return reports.high_priority_risks(_build_budget(spark, data_dir))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the budget by risk tier."""
    return reports.tier_summary(_build_budget(spark, data_dir))


def risk_report_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job and list the tables, views and reports it publishes."""
    tables = Tables(spark, data_dir)
    report_dir, database = _create_temp_outputs(spark, "reports")
    result_tables = reporting.build_result_tables(
        tables.events, tables.states, tables.forecasts
    )
    return reporting.run_reports(result_tables, database, report_dir)


def reports_from_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union all reports from published files whose scores exclude the pair at position 12."""
    table_path = Tables(spark, data_dir).path
    events_path, states_path, fetches_path = map(
        table_path, ("disaster_events", "listed_states", "forecast_payloads")
    )
    output_dir, budget_database = _create_temp_outputs(spark, "published")
    run_concurrently(
        spark,
        lambda: run_historical(
            spark, events_path, states_path, output_dir, withheld_position=12
        ),
        lambda: run_budget(
            spark, events_path, states_path, fetches_path, output_dir, budget_database
        ),
    )
    report_dir, database = _create_temp_outputs(spark, "reports")
    reporting.load_results(
        reporting.read_published_tables(spark, output_dir, output_dir), database
    )
    return reporting.union_reports(
        reporting.write_reports(database, report_dir)
    ).select(_REPORT_COLUMNS)


def pooled_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state reserves and a pooled national fund from the full annual loss distribution."""
    reserves_df = budget.with_reserve(
        budget.with_weather(*_baseline_and_weather(spark, data_dir))
    )
    return pooled_reserves(reserves_df, BUDGET_PROFILE.country)


def late_entry_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project final disaster counts per hazard and year, accounting for late-arriving records."""
    return project_late_entries(Tables(spark, data_dir).events)


def full_refresh_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs on the CSV exports and return risk and budget per state."""
    input_paths = map(
        Tables(spark, data_dir).path,
        ("event_csv_lines", "listed_states", "forecast_payloads"),
    )
    return run_full_refresh(
        spark, *input_paths, *_create_temp_outputs(spark, "refresh"), run_id="first"
    )


def approx_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reserves from approximate medians in a single pass over the event log."""
    tables = Tables(spark, data_dir)
    pairs_df = budget.with_weather(
        compute_approximate_baseline(_select_budget_events(tables)),
        state_weather(tables.states, tables.forecasts),
    )
    return budget.with_reserve(pairs_df).select(
        *PAIR_KEYS,
        "total_events",
        "avg_events_per_year",
        "composite_prob",
        "avg_damage",
        "recommended_budget",
    )


def budget_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total reserve and risk tiers for 27 combinations of weather, amplifier and confidence."""
    return scenarios.budget_sensitivity(*_baseline_and_weather(spark, data_dir))


def monthly_budget_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reserve each state would need under each month's seasonal normals."""
    tables = Tables(spark, data_dir)
    normals_df = seasonal_normals(daily_city_weather(tables.readings), tables.states)
    return scenarios.monthly_outlook(
        budget.compute_budget_baseline(tables.events, tables.states),
        tables.states,
        normals_df,
    )


def allocate_limited_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate half of the total required budget across pairs by occurrence probability."""
    return scenarios.allocate_fund(_build_budget(spark, data_dir))


def _compare_budget_with_events(
    tables: Tables, scenario_events_df: DataFrame
) -> DataFrame:
    (baseline_df, weather_df), scenario_baseline_df = run_concurrently(
        tables.spark,
        lambda: budget.compute_baseline_and_weather(
            tables.events, tables.states, tables.forecasts
        ),
        lambda: with_poisson_rate(
            compute_pair_baseline(scenario_events_df, [DAMAGE_COL])
        ),
    )
    return scenarios.compare_budgets(
        *(
            budget.recommend_budget(df, weather_df)
            for df in (baseline_df, scenario_baseline_df)
        )
    )


def budget_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reserves and tiers before and after deduplicating disaster reports."""
    tables = Tables(spark, data_dir)
    duplicate_groups_df = find_duplicate_groups(tables.events, tables.states)
    return _compare_budget_with_events(
        tables,
        deduplicate_disasters(_select_budget_events(tables), duplicate_groups_df),
    )


def budget_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reserves and tiers before and after applying pending revisions to the event log."""
    tables = Tables(spark, data_dir)
    revised_df = apply_revisions(tables.events, tables.revisions)
    return _compare_budget_with_events(
        tables, select_events(revised_df, tables.states, BUDGET_PROFILE)
    )


def budget_without_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reserves and tiers when failed fetches use the last valid forecast instead of the fallback."""
    tables = Tables(spark, data_dir)
    baseline_df, weather_df = budget.compute_baseline_and_weather(
        tables.events, tables.states, tables.forecasts
    )
    weather_variants = (
        weather_df,
        last_usable_weather(tables.states, tables.forecasts),
    )
    return scenarios.compare_budgets(
        *(budget.recommend_budget(baseline_df, df) for df in weather_variants)
    )


def daily_budget_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return an end-of-day budget snapshot for each day in the forecast archive."""
    tables = Tables(spark, data_dir)
    history = BudgetHistory(spark, create_scratch_dir(spark, "budget-history"))
    history.backfill(tables.events, tables.states, tables.forecasts)
    return history.read()


def risk_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's risk tier history, with one row per period of unchanged tier."""
    history = TierHistory(spark, create_scratch_dir(spark, "tier-history"))
    history.merge(daily_budget_backfill(spark, data_dir))
    return history.read()


def budget_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ten years of reserves against actual outcomes, using only prior events for each year."""
    return backtest.backtest_budget(_select_budget_events(Tables(spark, data_dir)))


def occurrence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted annual probabilities with observed frequencies over the ten backtest years."""
    backtest_counts_df = backtest.explode_test_years(
        count_events_per_year(_select_budget_events(Tables(spark, data_dir)))
    )
    return backtest.compute_calibration(
        backtest.backtest_occurrence(backtest_counts_df)
    )
