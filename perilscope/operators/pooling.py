"""Monte Carlo reserves from the annual loss distribution, per state and for a pooled national fund.

Each state-hazard pair has a Poisson-distributed number of events per year, each of low, medium or
high cost. This is equivalent to three independent Poisson counts, one per cost scenario. Executors
sample these counts over many years for each state, and a year's national loss is the sum over states.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from perilscope.config import DEFAULT_MODEL, BudgetModel
from perilscope.operators.budget import scenario_weights
from perilscope.runtime import repartition_for_compute, stage

# At this sample size, the coverage of the 90% and 99% reserves has standard errors of 0.15 and 0.05 percentage points.
SIMULATED_YEARS = 40_000

_TOTAL_COLUMNS = ("pair_count", "summed_budget", "mean_loss")


def pooled_reserves(
    reserves: DataFrame,
    country: str,
    model: BudgetModel = DEFAULT_MODEL,
    num_years: int = SIMULATED_YEARS,
) -> DataFrame:
    """Compute the total budget and the 90th and 99th percentile annual losses, per state and nationally.

    A state's samples depend only on its name and inputs, so they are reproducible regardless of row order.

    Args:
        reserves: The output of `with_reserve`. Pairs with a null budget are excluded.
        country: The `area` value of the national row.
        model: Provides the weights of the three cost scenarios.
        num_years: The number of years to simulate.
    """
    loss_components = [
        struct(
            (col("poisson_lambda") * weight).alias("rate"),
            col(f"loss_{scenario}").alias("cost"),
        )
        for scenario, weight in zip(
            ("low", "medium", "high"), scenario_weights(model), strict=True
        )
    ]
    budgeted = repartition_for_compute(
        reserves.filter("recommended_budget IS NOT NULL"), "state"
    )
    state_totals = budgeted.groupBy("state").agg(
        expr("count(*) AS pair_count"),
        expr("sum(recommended_budget) AS summed_budget"),
        expr("sum(poisson_lambda * expected_damage) AS mean_loss"),
        sort_array(flatten(collect_list(array(*loss_components)))).alias("causes"),
    )
    state_totals = stage(_with_simulated_losses(state_totals, num_years).drop("causes"))

    annual_losses = state_totals.selectExpr(
        "posexplode(losses) AS (year, loss)", *_TOTAL_COLUMNS
    )
    national = annual_losses.groupBy("year").agg(
        *(F.sum(name).alias(name) for name in ("loss", *_TOTAL_COLUMNS))
    )
    national = national.groupBy(
        lit("national").alias("scope"), lit(country).alias("area")
    ).agg(
        *(F.max(name).alias(name) for name in _TOTAL_COLUMNS),
        collect_list("loss").alias("losses"),
    )
    areas = state_totals.selectExpr(
        "'state' AS scope", "state AS area", *_TOTAL_COLUMNS, "losses"
    ).union(national)
    quantiles = (
        f"sort_array(losses)[{math.ceil(num_years * pct / 100) - 1}] AS reserve_{pct}"
        for pct in (90, 99)
    )
    return areas.selectExpr("scope", "area", *_TOTAL_COLUMNS, *quantiles)


def _with_simulated_losses(state_totals: DataFrame, num_years: int) -> DataFrame:
    def simulate_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                rng = np.random.default_rng(list(row["state"].encode()))
                losses = sum(
                    component["cost"] * rng.poisson(component["rate"], num_years)
                    for component in row["causes"]
                )
                yield batch.slice(index, 1).append_column("losses", pa.array([losses]))

    return state_totals.mapInArrow(
        simulate_losses, f"{state_totals.schema.toDDL()}, losses array<double>"
    )
