"""Peaks-over-threshold model: a generalised Pareto fit to the top 10% of each hazard's damages."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from perilscope.config import DAMAGE_COL
from perilscope.functions.building import create_literal_df
from perilscope.models.search import maximise_per_hazard
from perilscope.operators.quantiles import narrow_to_quantiles, count_values
from perilscope.runtime import materialize

SHAPE_RANGE = (0.01, 3.0)
MIN_TAIL_EVENTS = 20

_HAZARD_KEYS = ["disaster_type"]


def _compute_thresholds(value_counts: DataFrame) -> DataFrame:
    """Return each hazard's threshold: the lowest damage with a cumulative frequency of at least 90%."""
    hazard_window = Window.partitionBy(*_HAZARD_KEYS)
    return (
        narrow_to_quantiles(value_counts, _HAZARD_KEYS, [0.9])
        .withColumn("reached", F.sum("weight").over(hazard_window.orderBy("value")))
        .withColumn("known_events", F.sum("weight").over(hazard_window))
        .filter("10 * reached >= 9 * known_events")
        .groupBy(*_HAZARD_KEYS, "known_events")
        .agg(
            expr("min(value) AS threshold"),
            expr("known_events - min(reached) AS tail_events"),
        )
    )


def _fit_pareto(excesses: DataFrame) -> list[dict]:
    """Estimate the shape and scale per hazard by maximum likelihood.

    For a given shape-to-scale ratio the optimal shape has a closed form (Grimshaw, 1993), so only
    the log ratio is searched. The optimal scale lies within the range of the data.
    """
    hazard_stats = (
        excesses.groupBy(*_HAZARD_KEYS)
        .agg(F.sum("weight"), F.min("excess"), F.max("excess"))
        .collect()
    )
    counts = {hazard: count for hazard, count, _, _ in hazard_stats}
    intervals = {
        hazard: tuple(np.log(SHAPE_RANGE) - np.log([max_excess, min_excess]))
        for hazard, _, min_excess, max_excess in hazard_stats
    }

    def log_likelihood(
        hazard: str, log_ratio: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        mean_log = total / counts[hazard]
        shape = np.clip(mean_log, *SHAPE_RANGE)
        return log_ratio - np.log(shape) - (1 + 1 / shape) * mean_log

    term_sql = "weight * log1p(exp(parameter) * excess)"
    fits = []
    for hazard, optimum in maximise_per_hazard(
        excesses, term_sql, log_likelihood, intervals
    ).items():
        shape = np.clip(optimum.total / counts[hazard], *SHAPE_RANGE)
        fits.append(
            {
                "disaster_type": hazard,
                "tail_shape": shape,
                "tail_scale": shape / np.exp(optimum.parameter),
            }
        )
    return fits


def fit_damage_tails(reported_events: DataFrame) -> DataFrame:
    """Return each hazard's threshold, tail parameters, and the damage exceeded by 1 in 1000 events."""
    value_counts = count_values(reported_events, _HAZARD_KEYS, DAMAGE_COL)
    thresholds = materialize(_compute_thresholds(value_counts))
    # Safe to broadcast: there is only one row per hazard in the cleaning profile.
    excesses = materialize(
        value_counts.join(broadcast(thresholds), _HAZARD_KEYS)
        .filter(f"value > threshold AND tail_events >= {MIN_TAIL_EVENTS}")
        .selectExpr(*_HAZARD_KEYS, "value - threshold AS excess", "weight")
    )
    fits = create_literal_df(
        reported_events.sparkSession,
        _fit_pareto(excesses),
        "disaster_type string, tail_shape double, tail_scale double",
    )
    growth_factor = "pow(1000 * tail_events / known_events, tail_shape) - 1"
    return thresholds.join(fits, _HAZARD_KEYS, "left").selectExpr(
        "*",
        f"threshold + tail_scale / tail_shape * ({growth_factor}) AS damage_1_in_1000",
    )
