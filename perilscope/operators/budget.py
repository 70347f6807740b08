"""Compute each pair's reserve, priority score and risk tier from its history and its state's weather."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bround, coalesce, col, expr, lit, when

from perilscope.config import (
    BUDGET_PROFILE,
    DAMAGE_COL,
    DEFAULT_MODEL,
    DEFAULT_SETTINGS,
    PAIR_KEYS,
    BudgetModel,
    CleaningProfile,
    Settings,
)
from perilscope.functions.numbers import clip, min_max_scale
from perilscope.functions.text import title_case
from perilscope.operators.baseline import compute_pair_baseline, with_poisson_rate
from perilscope.operators.selection import select_events
from perilscope.operators.weather import state_weather, weather_severity
from perilscope.runtime import run_concurrently, materialize

RISK_TIERS = ("Low", "Medium", "High", "Critical")
HIGH_PRIORITY_TIERS = ("High", "Critical")
BUDGET_COLUMNS = (
    *PAIR_KEYS,
    "poisson_prob",
    "weather_severity",
    "composite_prob",
    "average_annual_loss",
    "recommended_budget",
    "priority_score",
    "risk_tier",
    "last_updated",
)


def compute_budget_baseline(
    events: DataFrame,
    states: DataFrame,
    profile: CleaningProfile = BUDGET_PROFILE,
    measures: Sequence[str] = (DAMAGE_COL,),
) -> DataFrame:
    """Compute each pair's typical impact, frequency and Poisson rate. Reserves need only the damage."""
    return with_poisson_rate(
        compute_pair_baseline(select_events(events, states, profile), measures)
    )


def compute_baseline_and_weather(
    events: DataFrame,
    states: DataFrame,
    fetches: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[DataFrame]:
    """Compute the budget's two independent inputs, the baseline and the weather, concurrently."""
    return run_concurrently(
        events.sparkSession,
        lambda: compute_budget_baseline(events, states, settings.budget_profile),
        lambda: materialize(state_weather(states, fetches, settings.fallback)),
    )


def with_weather(pairs: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join each pair to its state's weather rows and add `weather_severity`."""
    return pairs.join(weather, "state", "left").withColumn(
        "weather_severity", weather_severity()
    )


def with_composite_probability(
    pairs: DataFrame, model: BudgetModel = DEFAULT_MODEL
) -> DataFrame:
    """Add `composite_prob`: the historical probability scaled up by weather severity, then capped."""
    adjusted_prob = col("poisson_prob") * (
        1.0 + model.weather_amplifier * col("weather_severity")
    )
    return pairs.withColumn(
        "composite_prob", clip(adjusted_prob, upper=model.probability_cap)
    )


def scenario_weights(
    model: BudgetModel = DEFAULT_MODEL,
) -> tuple[Column, Column, Column]:
    """Return the weights of the low, medium and high loss scenarios at a row's `weather_severity`."""
    low_weight = model.low_weight - model.low_weight_fall * col("weather_severity")
    high_weight = model.high_weight + model.high_weight_rise * col("weather_severity")
    return low_weight, 1.0 - high_weight - low_weight, high_weight


def with_reserve(pairs: DataFrame, model: BudgetModel = DEFAULT_MODEL) -> DataFrame:
    """Add `recommended_budget` and its components to pairs with a baseline and a `weather_severity`.

    Severe weather shifts weight from the low loss scenario to the high one. The reserve is the
    average annual loss times a risk load based on the spread between those two scenarios.
    """
    damage = col("avg_damage")
    low_loss, medium_loss, high_loss = (
        damage * multiplier
        for multiplier in (model.low_loss, model.medium_loss, model.high_loss)
    )
    low_weight, medium_weight, high_weight = scenario_weights(model)
    expected_damage = (
        low_weight * low_loss + medium_weight * medium_loss + high_weight * high_loss
    )
    annual_loss = col("composite_prob") * expected_damage * col("avg_events_per_year")
    risk_load = 1.0 + model.z_score * (
        (high_loss - low_loss) / expr("IF(avg_damage = 0, 1, 2 * avg_damage)")
    )
    return with_composite_probability(pairs, model).withColumns(
        {
            "loss_low": low_loss,
            "loss_medium": medium_loss,
            "loss_high": high_loss,
            "expected_damage": expected_damage,
            "average_annual_loss": annual_loss,
            "risk_load_factor": risk_load,
            "recommended_budget": annual_loss * risk_load,
        }
    )


def risk_tier(score: Column, model: BudgetModel = DEFAULT_MODEL) -> Column:
    """Map a priority score to its risk tier. Upper limits are inclusive."""
    limits = zip(RISK_TIERS, (*model.tier_limits, float("inf")), strict=True)
    return coalesce(*(when(score <= limit, tier) for tier, limit in limits))


def with_priority(
    reserves: DataFrame, model: BudgetModel = DEFAULT_MODEL, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `priority_score` and `risk_tier`, and convert `disaster_type` to title case.

    The score is probability times reserve, min-max scaled to 0-100 within `scope`. It is rounded
    before the tier is assigned, and is null if all pairs have the same value.
    """
    raw_score = expr("composite_prob * recommended_budget")
    scaled_score = min_max_scale(
        raw_score, Window.partitionBy(*scope), if_constant=None
    )
    return reserves.withColumn(
        "priority_score", bround(scaled_score * 100.0, 1)
    ).withColumns(
        {
            "risk_tier": risk_tier(col("priority_score"), model),
            "disaster_type": title_case(col("disaster_type")),
        }
    )


def recommend_budget(
    baseline: DataFrame,
    weather: DataFrame,
    model: BudgetModel = DEFAULT_MODEL,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the budget table, with `last_updated` set to `run_time` (default: the current UTC time)."""
    timestamp = (run_time or datetime.now(timezone.utc)).strftime("%Y-%m-%d %H:%M")
    budget = with_priority(with_reserve(with_weather(baseline, weather), model), model)
    return budget.withColumn("last_updated", lit(timestamp)).select(*BUDGET_COLUMNS)


def build_budget(
    events: DataFrame,
    states: DataFrame,
    fetches: DataFrame,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the budget table from raw events and landed forecasts."""
    selected_events = select_events(events, states, settings.budget_profile)
    return budget_of_selected(selected_events, states, fetches, run_time, settings)


def budget_of_selected(
    selected_events: DataFrame,
    states: DataFrame,
    fetches: DataFrame,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the budget table from events already selected with the budget profile."""
    baseline, weather = run_concurrently(
        selected_events.sparkSession,
        lambda: with_poisson_rate(compute_pair_baseline(selected_events, [DAMAGE_COL])),
        lambda: materialize(state_weather(states, fetches, settings.fallback)),
    )
    return recommend_budget(baseline, weather, settings.model, run_time)
