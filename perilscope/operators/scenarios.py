"""What-if analysis of the budget under different model parameters, weather and funding levels."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, when

from perilscope.config import (
    DEFAULT_FALLBACK,
    DEFAULT_MODEL,
    PAIR_KEYS,
    BudgetModel,
    FallbackWeather,
)
from perilscope.functions.building import (
    create_literal_df,
    explode_literals,
    inline_literals,
)
from perilscope.operators.budget import (
    HIGH_PRIORITY_TIERS,
    with_priority,
    with_reserve,
    with_weather,
)
from perilscope.operators.reports import state_budget_summary
from perilscope.operators.weather import (
    HAZARD_ANOMALY_COLUMNS,
    WEATHER_COLUMNS,
    with_anomalies,
    with_fallback,
)

_SCENARIO_COLUMNS = ("alpha", "z_score", "weather")
_SCENARIO_DDL = "alpha double, z_score double, weather string"


def budget_sensitivity(
    baseline: DataFrame,
    weather: DataFrame,
    amplifiers: Sequence[float] = (0.2, 0.4, 0.6),
    z_scores: Sequence[float] = (0.84, 1.28, 1.645),
    model: BudgetModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the total reserve and tier counts per amplifier, z-score and weather (calm, forecast or extreme).

    `tier_changes` is relative to the reference scenario, which is always included: the model's own
    parameters under forecast weather.
    """
    param_grid = product(
        {*amplifiers, model.weather_amplifier},
        {*z_scores, model.z_score},
        ("calm", "forecast", "extreme"),
    )
    scenarios = [
        dict(zip(_SCENARIO_COLUMNS, params, strict=True))
        for params in sorted(param_grid)
    ]
    outlook = col("weather")
    alpha = col("alpha")
    z_score = col("z_score")
    severity = (
        when(outlook == "forecast", col("weather_severity"))
        .when(
            (outlook == "extreme") & col("disaster_type").isin(*HAZARD_ANOMALY_COLUMNS),
            1.0,
        )
        .otherwise(0.0)
    )
    scenario_inputs = (
        with_weather(baseline, weather)
        .select("*", inline_literals(scenarios, _SCENARIO_DDL))
        .withColumn("weather_severity", severity)
    )
    # The formulas accept columns in place of constants, so one pass covers all scenarios.
    scenario_model = replace(model, weather_amplifier=alpha, z_score=z_score)
    budgets = with_priority(
        with_reserve(scenario_inputs, scenario_model), model, scope=_SCENARIO_COLUMNS
    )

    is_standard = (
        (alpha == model.weather_amplifier)
        & (z_score == model.z_score)
        & (outlook == "forecast")
    )
    standard_tier = F.max(when(is_standard, col("risk_tier"))).over(
        Window.partitionBy(*PAIR_KEYS)
    )
    totals = (
        budgets.withColumn("standard_tier", standard_tier)
        .groupBy(*_SCENARIO_COLUMNS)
        .agg(
            F.sum("recommended_budget").alias("total_budget"),
            count_if(col("composite_prob") == model.probability_cap).alias(
                "capped_pairs"
            ),
            count_if(col("risk_tier").isin(*HIGH_PRIORITY_TIERS)).alias(
                "high_priority_pairs"
            ),
            expr("count_if(risk_tier IS DISTINCT FROM standard_tier) AS tier_changes"),
        )
    )
    all_scenarios = create_literal_df(baseline.sparkSession, scenarios, _SCENARIO_DDL)
    return all_scenarios.join(totals, list(_SCENARIO_COLUMNS), "left").fillna(0)


def monthly_outlook(
    baseline: DataFrame,
    states: DataFrame,
    normals: DataFrame,
    model: BudgetModel = DEFAULT_MODEL,
    fallback: FallbackWeather = DEFAULT_FALLBACK,
) -> DataFrame:
    """Compute each state's annual reserve under each calendar month's weather from `seasonal_normals`."""
    normal_weather = normals.selectExpr(
        "state",
        "calendar_month",
        "normal_temp AS avg_temp",
        "normal_rain AS total_rain_24h",
        "normal_wind AS avg_wind",
    )
    monthly_weather = (
        states.withColumn("calendar_month", explode_literals(list(range(1, 13)), "int"))
        .join(normal_weather, ["state", "calendar_month"], "left")
        .withColumn(
            "fallback_count",
            expr(" + ".join(f"int({name} IS NULL)" for name in WEATHER_COLUMNS)),
        )
    )
    reserves = with_reserve(
        with_weather(
            baseline, with_anomalies(with_fallback(monthly_weather, fallback))
        ),
        model,
    )
    return state_budget_summary(reserves, "calendar_month", "fallback_count")


def allocate_fund(budget: DataFrame, funded_fraction: float = 0.5) -> DataFrame:
    """Allocate a fraction of the total budget in proportion to probability, capped at each pair's budget.

    Uses water-filling: pairs reach their cap in order of budget per unit of probability. Each pair
    yields a candidate level by assuming all preceding pairs are fully funded. No candidate exceeds
    the true level and the first underfunded pair's is exact, so the true level is their maximum.
    """
    global_window = Window.partitionBy()
    cap_level = expr("recommended_budget / composite_prob")
    preceding_window = global_window.orderBy(cap_level, *PAIR_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = global_window.orderBy(cap_level.desc(), *map(desc, PAIR_KEYS))
    total_fund = F.sum("recommended_budget").over(global_window) * funded_fraction
    remaining_fund = total_fund - coalesce(
        F.sum("recommended_budget").over(preceding_window), lit(0.0)
    )
    return (
        budget.filter("recommended_budget > 0")
        .withColumn(
            "level", remaining_fund / F.sum("composite_prob").over(remaining_window)
        )
        .selectExpr(
            *PAIR_KEYS,
            "composite_prob",
            "recommended_budget",
            "least(recommended_budget, max(level) OVER () * composite_prob) AS allocation",
        )
        .withColumn("funded_share", expr("allocation / recommended_budget"))
    )


def compare_budgets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each pair's reserve and tier in two budgets. `budget_change` treats a missing reserve as 0."""

    def select_with_suffix(budget: DataFrame, suffix: str) -> DataFrame:
        return budget.selectExpr(
            *PAIR_KEYS,
            f"recommended_budget AS budget_{suffix}",
            f"risk_tier AS tier_{suffix}",
        )

    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), list(PAIR_KEYS), "full"
    )
    return joined.withColumn(
        "budget_change", expr("coalesce(budget_after, 0) - coalesce(budget_before, 0)")
    )
