"""Estimate unreported damage from an event's other attributes.

An event's log damage is modelled as its pair's baseline plus a linear function of how far its
deaths, people affected, magnitude and year deviate from their baselines. A missing feature is
treated as zero deviation.
The model is a table with one row per pair, so it is saved and loaded like any other table.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from perilscope.config import BUDGET_PROFILE, DAMAGE_COL, PAIR_KEYS, CleaningProfile
from perilscope.functions.building import explode_literals, nested_literal
from perilscope.functions.numbers import finite
from perilscope.operators.quantiles import (
    narrow_to_quantiles,
    count_values,
    weighted_quantile,
)
from perilscope.runtime import broadcast_if_small, materialize

FIRST_TEST_YEAR = 2016

# SQL expressions for the variables whose baseline is learned per pair.
_LOG_FEATURE_EXPRS = {
    "damage": "log1p(known_damage)",
    "deaths": "IF(total_deaths >= 0, log1p(total_deaths), NULL)",
    "affected": "IF(total_affected >= 0, log1p(total_affected), NULL)",
    "decade": "start_year / 10",
}
_LOG_MAGNITUDE_SQL = "signum(magnitude) * log1p(abs(magnitude))"

# Pseudo-count for shrinking a pair's baseline towards its state's mean.
_PRIOR_EVENTS = 0.5

# The ridge penalty keeps the regression solvable when a feature is always missing.
_L2_PENALTY = 1.0

# Cap on log damage, so that exponentiating it does not overflow a double.
_MAX_LOG_DAMAGE = 709


def split_events(
    selected_events: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Select the model's input columns and assign each event to the `train`, `test` or `fill` split."""
    split_sql = f"IF({DAMAGE_COL} >= 0, IF(start_year >= {first_test_year}, 'test', 'train'), 'fill')"
    return selected_events.withColumn("magnitude", finite(col("magnitude"))).selectExpr(
        "event_id",
        *PAIR_KEYS,
        f"{split_sql} AS split",
        f"{DAMAGE_COL} AS known_damage",
        "total_deaths",
        "total_affected",
        "magnitude",
        "start_year",
    )


def _fit_pair_baselines(train_events: DataFrame, all_pairs: DataFrame) -> DataFrame:
    """Compute each pair's baselines, falling back to the state or global mean where it has no data."""
    feature_exprs = _LOG_FEATURE_EXPRS | {
        "strength": _LOG_MAGNITUDE_SQL,
        "square": f"pow({_LOG_MAGNITUDE_SQL}, 2)",
    }
    pair_sums = train_events.groupBy(*PAIR_KEYS).agg(
        *(
            F.expr(f"struct(sum({expr}) AS total, count({expr}) AS events) AS {name}")
            for name, expr in feature_exprs.items()
        )
    )

    def mean_sql(name: str, window: str) -> str:
        return f"try_divide(sum({name}.total) OVER ({window}), sum({name}.events) OVER ({window}))"

    def smoothed_mean_sql(name: str) -> str:
        prior = (
            f"coalesce({mean_sql(name, 'PARTITION BY state')}, {mean_sql(name, '')})"
        )
        weight = f"{_PRIOR_EVENTS}D"
        return f"(coalesce({name}.total, 0) + {weight} * {prior}) / (coalesce({name}.events, 0) + {weight})"

    mean_magnitude, mean_square = (
        mean_sql(name, "PARTITION BY disaster_type") for name in ("strength", "square")
    )
    return all_pairs.join(pair_sums, list(PAIR_KEYS), "left").selectExpr(
        *PAIR_KEYS,
        *(f"{smoothed_mean_sql(name)} AS usual_{name}" for name in _LOG_FEATURE_EXPRS),
        f"{mean_magnitude} AS usual_strength",
        f"sqrt(greatest({mean_square} - pow({mean_magnitude}, 2), 1e-6)) AS strength_spread",
    )


def _build_deviation_features() -> list[str]:
    """Build the feature SQL. Interaction terms let a feature carry more weight when another is missing."""
    deviations = {
        name: f"({_LOG_FEATURE_EXPRS[name]} - usual_{name})"
        for name in ("deaths", "affected")
    }
    deviations["strength"] = (
        f"({_LOG_MAGNITUDE_SQL} - usual_strength) / strength_spread"
    )
    terms = [f"{_LOG_FEATURE_EXPRS['decade']} - usual_decade", *deviations.values()]
    for name, deviation in deviations.items():
        terms += [
            f"IF({deviations[other]} IS NULL, {deviation}, 0)"
            for other in deviations
            if other != name
        ]
    return [f"coalesce({term}, 0)" for term in terms]


def _fit_ridge(examples: DataFrame, features: list[str], target: str) -> list[float]:
    """Fit a ridge regression without an intercept, aggregating the Gram matrix in a single pass."""
    terms = {f"term_{i}": term for i, term in enumerate([*features, target])}
    term_values = examples.selectExpr(
        *(f"{term} AS {name}" for name, term in terms.items())
    )
    product_sums = (
        term_values.selectExpr(
            "*", f"posexplode(array({', '.join(terms)})) AS (place, factor)"
        )
        .groupBy("place")
        .agg(*(F.expr(f"sum(factor * {name})") for name in terms))
    )
    gram = np.zeros((len(terms), len(terms)))
    for i, *row in product_sums.collect():
        gram[i] = row
    return np.linalg.solve(
        gram[:-1, :-1] + _L2_PENALTY * np.eye(len(features)), gram[:-1, -1]
    ).tolist()


def fit_damage_model(
    events: DataFrame, states: DataFrame, profile: CleaningProfile = BUDGET_PROFILE
) -> DataFrame:
    """Fit the model on the `train` rows of `split_events`, for every listed state and profile hazard."""
    train_events = events.filter("split = 'train'")
    hazards = explode_literals(list(profile.labels), "string").alias("disaster_type")
    baselines = broadcast_if_small(
        materialize(_fit_pair_baselines(train_events, states.select("state", hazards)))
    )
    slopes = _fit_ridge(
        train_events.join(baselines, list(PAIR_KEYS)),
        _build_deviation_features(),
        f"{_LOG_FEATURE_EXPRS['damage']} - usual_damage",
    )
    return baselines.withColumn("slopes", nested_literal(slopes, "array<double>"))


def predict_damage(events: DataFrame, model: DataFrame) -> DataFrame:
    """Return a finite, non-negative `predicted_damage` for every row of `split_events`."""
    adjustment = " + ".join(
        f"slopes[{i}] * {feature}"
        for i, feature in enumerate(_build_deviation_features())
    )
    log_damage = f"least(greatest(usual_damage + {adjustment}, 0), {_MAX_LOG_DAMAGE})"
    return events.join(broadcast_if_small(model), list(PAIR_KEYS), "left").selectExpr(
        "event_id",
        *PAIR_KEYS,
        "split",
        "known_damage",
        f"expm1({log_damage}) AS predicted_damage",
    )


def compute_test_errors(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of log damage on `test` rows, for the model and a median benchmark.

    The benchmark predicts the pair's `train` median, falling back to the median of all `train` rows.
    """
    value_counts = count_values(
        events.filter("split = 'train'"), PAIR_KEYS, "known_damage"
    )

    def compute_medians(*keys: str) -> DataFrame:
        narrowed_counts = narrow_to_quantiles(
            value_counts.select(*keys, "value", "weight"), keys, [0.5]
        )
        return narrowed_counts.groupBy(*keys).agg(
            weighted_quantile(0.5).alias("median")
        )

    return (
        predictions.filter("split = 'test'")
        .join(
            broadcast_if_small(materialize(compute_medians(*PAIR_KEYS))),
            list(PAIR_KEYS),
            "left",
        )
        .withColumn("median", coalesce("median", compute_medians().scalar()))
        .selectExpr(
            "count(*) AS test_events",
            "avg(abs(log1p(predicted_damage) - log1p(known_damage))) AS model_error",
            "avg(abs(log1p(median) - log1p(known_damage))) AS median_error",
        )
    )
