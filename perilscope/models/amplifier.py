"""Estimate from historical data how much severe weather increases event rates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from perilscope.config import PAIR_KEYS
from perilscope.functions.building import create_literal_df
from perilscope.functions.dates import start_date
from perilscope.models.search import maximise_per_hazard
from perilscope.operators.baseline import with_poisson_rate
from perilscope.operators.weather import severity_by_hazard
from perilscope.runtime import materialize

AMPLIFIER_RANGE = (0.0, 20.0)
MIN_EVENTS = 10


def _build_daily_observations(
    events: DataFrame, daily_weather: DataFrame, city_states: DataFrame
) -> DataFrame:
    """Return `severity` and `events` for each pair on each observed day covered by the event log."""
    daily_counts = materialize(
        events.groupBy(*PAIR_KEYS, "start_year", "start_month", "start_day").agg(
            count("*").alias("events")
        )
    )
    rates = with_poisson_rate(
        daily_counts.groupBy(*PAIR_KEYS).agg(
            F.sum("events").alias("total_events"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
        )
    ).selectExpr(*PAIR_KEYS, "poisson_lambda", "max(last_year) OVER () AS end_of_log")
    counts_by_date = daily_counts.select(
        *PAIR_KEYS, start_date().alias("obs_date"), "events"
    )
    return (
        severity_by_hazard(daily_weather.join(city_states, "city"))
        .join(rates, list(PAIR_KEYS))
        .filter(
            "severity IS NOT NULL AND poisson_lambda IS NOT NULL AND year(obs_date) <= end_of_log"
        )
        .join(counts_by_date, [*PAIR_KEYS, "obs_date"], "left")
        .selectExpr(
            "disaster_type",
            "severity",
            "poisson_lambda",
            "coalesce(events, 0) AS events",
        )
    )


def fit_weather_amplifiers(
    events: DataFrame, daily_weather: DataFrame, city_states: DataFrame
) -> DataFrame:
    """Estimate each hazard's daily rate multiplier, `1 + alpha`, at maximum weather severity.

    Daily counts are Poisson with mean `c * poisson_lambda * (1 + alpha * severity)`. The
    maximum-likelihood `c` makes the means sum to the event count, leaving a search over `alpha`
    only. The multiplier is null if there are too few events or severity is constant.
    """
    observations = materialize(
        _build_daily_observations(events, daily_weather, city_states)
    )
    totals = observations.groupBy("disaster_type").agg(
        expr("count(*) AS case_count"),
        expr("sum(events) AS event_count"),
        expr("sum(poisson_lambda * severity) / sum(poisson_lambda) AS usual_severity"),
        expr(
            f"sum(events) >= {MIN_EVENTS} AND min(severity) < max(severity) AS can_fit"
        ),
    )
    hazard_stats = {row.disaster_type: row.asDict() for row in totals.collect()}

    def log_likelihood(
        hazard: str, alpha: np.ndarray, term_sum: np.ndarray
    ) -> np.ndarray:
        return term_sum - hazard_stats[hazard]["event_count"] * np.log1p(
            alpha * hazard_stats[hazard]["usual_severity"]
        )

    search_bounds = {
        hazard: AMPLIFIER_RANGE
        for hazard, stats in hazard_stats.items()
        if stats["can_fit"]
    }
    term_sql = "events * log1p(parameter * severity)"
    for hazard, optimum in maximise_per_hazard(
        observations.filter("events > 0"), term_sql, log_likelihood, search_bounds
    ).items():
        hazard_stats[hazard]["weather_multiplier"] = 1.0 + optimum.parameter
    return create_literal_df(
        events.sparkSession,
        list(hazard_stats.values()),
        "disaster_type string, case_count bigint, event_count bigint, weather_multiplier double",
    )
