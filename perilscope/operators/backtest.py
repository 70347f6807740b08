"""Backtest the budget model: fit it on earlier events only and compare it with actual outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit

from perilscope.config import DAMAGE_COL, DEFAULT_MODEL, PAIR_KEYS, BudgetModel
from perilscope.operators.baseline import summarise_pairs, with_poisson_rate
from perilscope.operators.budget import with_reserve
from perilscope.operators.imputation import (
    YEAR_COLUMN,
    compute_measure_stats,
    count_measure_values,
)
from perilscope.runtime import materialize

TEST_YEARS = range(2016, 2026)


def _test_years_from(year_sql: str, test_years: range) -> Column:
    """Return an array of the test years at or after the SQL expression `year_sql`."""
    year_literals = ", ".join(map(str, test_years))
    return expr(
        f"slice(array({year_literals}), greatest({year_sql} - {test_years[0]}, 0) + 1, {len(test_years)})"
    )


def backtest_budget(
    selected_events: DataFrame,
    test_years: range = TEST_YEARS,
    model: BudgetModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compare each test year's outcome with the reserve from earlier years at zero weather severity.

    Value counts are computed once, with all years before the first test year grouped into one `era`.
    Each test year then imputes missing values and takes medians from earlier eras only. An era is
    exploded across its test years only after being reduced to bucket sums and the values around
    the medians.
    """
    dated_events = selected_events.filter(col(YEAR_COLUMN) <= test_years[-1])
    events_with_era = dated_events.withColumn(
        "era", greatest(YEAR_COLUMN, lit(test_years[0] - 1))
    )
    value_counts = materialize(
        count_measure_values(events_with_era, [DAMAGE_COL, YEAR_COLUMN], by=["era"])
    )

    scope = ["test_year"]
    history = value_counts.withColumn(
        "test_year", _test_years_from("era + 1", test_years)
    )
    baseline = with_poisson_rate(
        summarise_pairs(compute_measure_stats(history, scope), [DAMAGE_COL], scope)
    )
    reserves = with_reserve(baseline.withColumn("weather_severity", lit(0.0)), model)
    outcomes = (
        value_counts.filter(col("measure") == DAMAGE_COL)
        .groupBy(col("era").alias("test_year"), *PAIR_KEYS)
        .agg(expr("sum(weight) AS events"), expr("sum(value * weight) AS damage"))
    )
    return reserves.join(outcomes, [*scope, *PAIR_KEYS], "left").selectExpr(
        *scope,
        *PAIR_KEYS,
        "poisson_prob",
        "recommended_budget",
        "coalesce(events, 0) AS actual_events",
        "coalesce(damage, 0) AS actual_damage",
        "coalesce(damage, 0) <= recommended_budget AS covered",
    )


def explode_test_years(
    yearly_counts: DataFrame, test_years: range = TEST_YEARS
) -> DataFrame:
    """Repeat each row of `count_events_per_year` for every `test_year` at or after its own year."""
    history = yearly_counts.filter(col(YEAR_COLUMN) <= test_years[-1])
    return history.withColumn(
        "test_year",
        explode(_test_years_from(f"greatest({YEAR_COLUMN}, 0)", test_years)),
    )


def backtest_occurrence(history: DataFrame, *features: Column) -> DataFrame:
    """Return `poisson_prob` from earlier years and `occurred`, per test year and pair with a history.

    Args:
        history: The output of `explode_test_years`.
        features: Additional aggregates to compute over the same rows.
    """
    prior_years_filter = f"FILTER (WHERE {YEAR_COLUMN} < test_year)"
    pairs = history.groupBy("test_year", *PAIR_KEYS).agg(
        expr(f"sum(events_in_year) {prior_years_filter} AS total_events"),
        expr(f"min({YEAR_COLUMN}) {prior_years_filter} AS first_year"),
        expr(f"max({YEAR_COLUMN}) {prior_years_filter} AS last_year"),
        expr(f"bool_or({YEAR_COLUMN} = test_year) AS occurred"),
        *features,
    )
    return with_poisson_rate(pairs.filter("total_events > 0"))


def compute_calibration(
    forecasts: DataFrame, prob_col: str = "poisson_prob", num_bins: int = 10
) -> DataFrame:
    """Compute the observed event rate and the Brier score per bin of forecast probability."""
    prob_bin = expr(
        f"int(least(floor({prob_col} * {num_bins}), {num_bins - 1})) AS prob_bin"
    )
    return forecasts.groupBy(prob_bin).agg(
        expr("count(*) AS forecast_count"),
        expr(f"avg({prob_col}) AS mean_prob"),
        expr("avg(int(occurred)) AS observed_rate"),
        expr(f"avg(pow({prob_col} - int(occurred), 2)) AS brier_score"),
    )
