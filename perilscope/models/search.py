"""Maximise single-parameter likelihoods without collecting the data to the driver."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from perilscope.functions.building import nested_literal

# Each pass narrows the interval 32-fold, ending at about 1e-8 of its initial width.
_GRID_SIZE = 65
_NUM_PASSES = 5


class Optimum(NamedTuple):
    """The best parameter value, and the sum over the data at that value."""

    parameter: float
    total: float


def maximise_per_hazard(
    observations: DataFrame,
    term_sql: str,
    objective: Callable[[str, np.ndarray, np.ndarray], np.ndarray],
    intervals: Mapping[str, tuple[float, float]],
) -> dict[str, Optimum]:
    """Run a coarse-to-fine grid search. Each pass is one aggregation that returns a sum per candidate.

    Args:
        observations: Materialized rows with a `disaster_type` column.
        term_sql: SQL for a row's contribution to the sum, in terms of its columns and `parameter`.
        objective: Maps a hazard, its candidates and their sums to the values to maximise.
        intervals: The inclusive search range for each hazard.
    """
    intervals, optima = dict(intervals), {}
    for _ in range(_NUM_PASSES if intervals else 0):
        grids = {
            hazard: np.linspace(*bounds, _GRID_SIZE)
            for hazard, bounds in intervals.items()
        }
        candidates = nested_literal(
            {hazard: grid.tolist() for hazard, grid in grids.items()},
            "map<string, array<double>>",
        )
        sums = (
            observations.select(
                "*",
                posexplode(candidates[col("disaster_type")]).alias(
                    "place", "parameter"
                ),
            )
            .groupBy("disaster_type", "place")
            .agg(expr(f"sum({term_sql})"))
        )
        totals = {hazard: np.zeros(_GRID_SIZE) for hazard in grids}
        for hazard, index, total in sums.collect():
            totals[hazard][index] = total
        for hazard, grid in grids.items():
            index = int(np.argmax(objective(hazard, grid, totals[hazard])))
            optima[hazard] = Optimum(float(grid[index]), float(totals[hazard][index]))
            intervals[hazard] = (
                grid[max(index - 1, 0)],
                grid[min(index + 1, _GRID_SIZE - 1)],
            )
    return optima
