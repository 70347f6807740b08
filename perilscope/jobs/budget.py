"""Budget job: compute a ranked, tiered reserve for every state and hazard."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import DEFAULT_SETTINGS, Settings
from perilscope.operators.budget import compute_baseline_and_weather, recommend_budget
from perilscope.operators.ranking import descending_order, with_position
from perilscope.operators.reports import tier_summary
from perilscope.runtime import run_concurrently, materialize
from perilscope.sources.csv_files import write_csv, write_ranked_csv
from perilscope.sources.databases import Database
from perilscope.sources.schemas import FORECASTS_SCHEMA
from perilscope.sources.states import read_states
from perilscope.sources.tables import read_events, read_table

BUDGET_TABLE = "budget_recommendations"

logger = logging.getLogger(__name__)


class BudgetRunResult(NamedTuple):
    """The DataFrames published by a budget run."""

    budget: DataFrame
    tiers: DataFrame
    fallback_states: DataFrame


def run_budget(
    spark: SparkSession,
    events_path: str,
    states_path: str | None,
    forecasts_path: str,
    output_dir: str,
    database: Database,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> BudgetRunResult:
    """Compute and publish the budget, materializing it fully before overwriting the previous output.

    Writes three CSV directories under `output_dir`: the ranked budget, the tier summary, and the
    states that use fallback weather. Also replaces the budget table in `database`.
    """
    events = read_events(spark, events_path)
    states = read_states(spark, states_path)
    forecasts = read_table(spark, forecasts_path, FORECASTS_SCHEMA)
    baseline, weather = compute_baseline_and_weather(
        events, states, forecasts, settings
    )
    recommendations = recommend_budget(baseline, weather, settings.model, run_time)
    budget = materialize(
        with_position(recommendations, descending_order("recommended_budget"))
    )
    result = BudgetRunResult(
        budget,
        tier_summary(budget),
        weather.filter("is_fallback").select("state", "fetch_id"),
    )
    run_concurrently(
        spark,
        lambda: write_ranked_csv(result.budget, f"{output_dir}/{BUDGET_TABLE}"),
        lambda: write_csv(result.tiers, f"{output_dir}/tier_summary", ["position"]),
        lambda: _log_fallback_states(
            result.fallback_states, f"{output_dir}/fallback_states"
        ),
        lambda: database.replace_table(BUDGET_TABLE, result.budget.drop("position")),
    )
    return result


def _log_fallback_states(states: DataFrame, path: str) -> None:
    write_csv(states, path, ["state"])
    if count := states.count():
        logger.warning(
            "%d states have no usable forecast and use fallback weather; see %s",
            count,
            path,
        )
