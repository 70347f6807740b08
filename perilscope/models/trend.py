"""Fit a log-linear Poisson trend to each pair's yearly event counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from perilscope.config import PAIR_KEYS
from perilscope.functions.numbers import poisson_occurrence_probability

# Bisection covers log growth from -64 to 64 and halves the step down to floating-point precision.
_INITIAL_STEP_SIZE = 32.0
_BISECTION_ITERATIONS = 60


def _expected_year_offset_sql(slope: str) -> str:
    """Return SQL for the mean event year, relative to the span's midpoint, under log growth `slope`."""
    closed_form = f"(years / tanh(years * {slope} / 2) - 1 / tanh({slope} / 2)) / 2"
    linear_approx = f"(years * years - 1) * {slope} / 12"
    return f"IF(abs(years * {slope}) < 1e-3, {linear_approx}, {closed_form})"


def fit_frequency_trends(
    yearly_counts: DataFrame, min_events: int = 10, min_years: int = 3
) -> DataFrame:
    """Estimate each pair's `yearly_growth` and its event rate in the year after the data ends.

    Takes the output of `count_events_per_year`. At the maximum-likelihood estimate, the fitted
    counts match the observed total and mean year. The mean year increases with the growth rate,
    so bisection solves for it, for all pairs at once.
    """
    pairs = yearly_counts.groupBy(*PAIR_KEYS).agg(
        expr("sum(events_in_year) AS dated_events"),
        expr("count(*) AS active_years"),
        expr("sum(double(start_year) * events_in_year) AS year_sum"),
        expr("double(min(min(start_year)) OVER ()) AS first_year"),
        expr("double(max(max(start_year)) OVER ()) AS last_year"),
    )
    bisection_sql = f"""
        aggregate(sequence(0, {_BISECTION_ITERATIONS}), 0D, (slope, halving) ->
            slope + signum(mean_offset - {_expected_year_offset_sql("slope")}) * {_INITIAL_STEP_SIZE}D / pow(2, halving))
    """
    # Ratio of the total fitted count over the span to the next year's fitted count.
    span_weight = (
        "IF(log_growth = 0, years, -expm1(-years * log_growth) / expm1(log_growth))"
    )
    return (
        pairs.filter(f"dated_events >= {min_events} AND active_years >= {min_years}")
        .selectExpr(
            "*",
            "last_year - first_year + 1 AS years",
            "(year_sum - dated_events * (first_year + last_year) / 2) / dated_events AS mean_offset",
        )
        .selectExpr("*", f"{bisection_sql} AS log_growth")
        .selectExpr(
            *PAIR_KEYS,
            "dated_events",
            "exp(log_growth) AS yearly_growth",
            f"dated_events / {span_weight} AS next_year_rate",
        )
        .withColumn(
            "next_year_prob", poisson_occurrence_probability(col("next_year_rate"))
        )
    )
