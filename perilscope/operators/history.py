"""Compute historical daily budgets and the risk tier validity periods of each state-hazard pair."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    min_by,
    to_date,
)
from pyspark.sql.types import ArrayType

from perilscope.config import (
    DEFAULT_FALLBACK,
    DEFAULT_MODEL,
    PAIR_KEYS,
    BudgetModel,
    FallbackWeather,
)
from perilscope.functions.building import nested_literal
from perilscope.operators.budget import with_priority, with_reserve, with_weather
from perilscope.operators.forecasts import latest_forecasts
from perilscope.operators.weather import weather_from_summaries
from perilscope.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema

DAILY_BUDGETS_SCHEMA = build_schema(
    run_date=DATE,
    state=TEXT,
    disaster_type=TEXT,
    weather_severity=DOUBLE,
    composite_prob=DOUBLE,
    recommended_budget=DOUBLE,
    priority_score=DOUBLE,
    risk_tier=TEXT,
)
TIER_PERIODS_SCHEMA = build_schema(
    state=TEXT,
    disaster_type=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    risk_tier=TEXT,
    previous_tier=TEXT,
    run_count=LONG,
    peak_budget=DOUBLE,
    runs=ArrayType(build_schema(run_date=DATE, recommended_budget=DOUBLE)),
)


def collect_fetch_dates(fetches: DataFrame) -> list[date]:
    """Return the distinct fetch dates in ascending order."""
    fetch_dates = fetches.select(to_date("fetched_at").alias("day")).distinct()
    return sorted(row.day for row in fetch_dates.collect())


def daily_weather(
    states: DataFrame,
    fetches: DataFrame,
    run_dates: list[date],
    fallback: FallbackWeather = DEFAULT_FALLBACK,
) -> DataFrame:
    """Return each state's weather as of the end of each `run_date`, forward-filling each city's latest fetch."""
    run_date_array = nested_literal(run_dates, "array<date>")
    fetch_date = to_date("fetched_at")

    def is_valid_on(day: Column) -> Column:
        return (day >= fetch_date) & ~(day >= col("replaced_on")).eqNullSafe(True)

    daily_forecasts = (
        latest_forecasts(fetches, states, per=[fetch_date])
        .withColumn(
            "replaced_on",
            lead(fetch_date).over(Window.partitionBy("city").orderBy("fetched_at")),
        )
        .withColumn("run_date", explode(F.filter(run_date_array, is_valid_on)))
    )
    return weather_from_summaries(
        states.withColumn("run_date", explode(run_date_array)),
        daily_forecasts,
        fallback,
        ["run_date"],
    )


def daily_budgets(
    baseline: DataFrame, weather: DataFrame, model: BudgetModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute the budget for each day of `daily_weather`, with priorities scaled within each day."""
    reserves = with_reserve(with_weather(baseline, weather), model)
    return with_priority(reserves, model, scope=["run_date"]).select(
        DAILY_BUDGETS_SCHEMA.names
    )


def build_tier_periods(budgets: DataFrame) -> DataFrame:
    """Group each pair's daily budgets into consecutive periods with the same tier, collecting them in `runs`."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("run_date")
    return (
        budgets.withColumn("previous_tier", lag("risk_tier").over(pair_window))
        .withColumn(
            "period",
            count_if(expr("risk_tier IS DISTINCT FROM previous_tier")).over(
                pair_window
            ),
        )
        .groupBy(*PAIR_KEYS, "period", "risk_tier")
        .agg(
            F.min("run_date").alias("valid_from"),
            min_by("previous_tier", "run_date").alias("previous_tier"),
            count("*").alias("run_count"),
            F.max("recommended_budget").alias("peak_budget"),
            expr(
                "sort_array(collect_list(struct(run_date, recommended_budget))) AS runs"
            ),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*PAIR_KEYS).orderBy("valid_from")
            ),
        )
        .select(TIER_PERIODS_SCHEMA.names)
    )
