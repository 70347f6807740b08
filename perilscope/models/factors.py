"""Multiplicative model of damage per event: a state factor times a hazard factor.

The factors are fitted so that the marginal totals match the observed ones for every state and every
hazard. State factors have a closed form given the hazard factors, so only the few hazard factors
are solved iteratively.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from perilscope.config import DAMAGE_COL, PAIR_KEYS
from perilscope.functions.building import nested_literal
from perilscope.runtime import materialize

_MAX_ITERATIONS = 200
_MAX_STEP_SIZE = 1.0
_TOLERANCE = 1e-6


def _build_state_profiles(pairs: DataFrame, hazards: list[str]) -> DataFrame:
    """Return one row per state, with `events` and `damages` arrays in the order of `hazards`."""
    return (
        pairs.groupBy("state")
        .agg(
            expr(
                "map_from_entries(collect_list((disaster_type, (events, damage)))) AS own"
            ),
            expr("sum(damage) AS state_damage"),
        )
        .withColumn("hazards", nested_literal(hazards, "array<string>"))
        .selectExpr(
            "* EXCEPT (own)",
            "transform(hazards, hazard -> coalesce(own[hazard].events, 0)) AS events",
            "transform(hazards, hazard -> coalesce(own[hazard].damage, 0)) AS damages",
        )
    )


def _with_state_factors(profiles: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add `hazard_factors` and the `state_factor` that reproduces each state's observed total."""
    exposure = " + ".join(
        f"events[{i}] * hazard_factors[{i}]" for i in range(len(factors))
    )
    return profiles.withColumn(
        "hazard_factors", nested_literal(factors.tolist(), "array<double>")
    ).selectExpr("*", f"state_damage / ({exposure}) AS state_factor")


def _fit_hazard_factors(
    profiles: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the hazard factors by Newton's method in log space, with one aggregation per iteration.

    Returns the factors and a reachability matrix of the hazards. Two hazards are connected if a
    state reports both, or transitively through other hazards.
    """
    num_hazards = len(factors)
    observed = [f"damages[{i}]" for i in range(num_hazards)]
    fitted = [
        f"(state_factor * hazard_factors[{i}] * events[{i}])"
        for i in range(num_hazards)
    ]
    product_exprs = [
        f"sum({left} / state_damage * {right})"
        for left in observed + fitted
        for right in fitted
    ]
    for _ in range(_MAX_ITERATIONS):
        sums = _with_state_factors(profiles, factors).selectExpr(*product_exprs).first()
        # The diagonal terms cancel. Zeroing them preserves precision for weakly coupled hazards with large totals.
        cross_products, coupling = np.array(sums).reshape(
            2, num_hazards, num_hazards
        ) * (1 - np.eye(num_hazards))
        residuals = (cross_products - cross_products.T).sum(axis=1)
        row_scale = np.where(coupling.any(axis=1), coupling.sum(axis=1), 1.0)
        step = np.linalg.lstsq(
            np.eye(num_hazards) - coupling / row_scale[:, None],
            residuals / row_scale,
            rcond=1e-13,
        )[0]
        step_norm = np.abs(step).max()
        factors = factors * np.exp(step / max(1.0, step_norm / _MAX_STEP_SIZE))
        if step_norm < _TOLERANCE:
            return factors, np.linalg.matrix_power(
                coupling + np.eye(num_hazards) > 0, num_hazards
            )
    raise RuntimeError(
        f"The hazard factors did not settle within {_MAX_ITERATIONS} steps"
    )


def fit_damage_factors(reported_events: DataFrame) -> DataFrame:
    """Return the `fitted_damage` for every state and hazard connected through observed pairs."""
    pairs = materialize(
        reported_events.groupBy(*PAIR_KEYS).agg(
            count("*").alias("events"), F.sum(DAMAGE_COL).alias("damage")
        )
    )
    hazard_means = dict(
        sorted(
            pairs.groupBy("disaster_type")
            .agg(expr("sum(damage) / sum(events)"))
            .collect()
        )
    )
    profiles = _build_state_profiles(pairs, list(hazard_means))
    factors = np.ones(1)
    reachability = np.empty(0)
    if hazard_means:
        profiles = materialize(profiles)
        factors, reachability = _fit_hazard_factors(
            profiles, np.array(list(hazard_means.values()))
        )
    return (
        _with_state_factors(profiles, factors)
        .withColumn(
            "ties", nested_literal(reachability.tolist(), "array<array<boolean>>")
        )
        .selectExpr("*", "posexplode(hazards) AS (place, disaster_type)")
        .filter("ties[place][int(array_position(events, array_max(events))) - 1]")
        .selectExpr(
            *PAIR_KEYS,
            "events[place] AS known_events",
            "try_divide(damages[place], events[place]) AS mean_damage",
            "state_factor * hazard_factors[place] AS fitted_damage",
        )
    )
