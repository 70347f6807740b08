"""Compute vulnerability scores per state and hazard from event severity and frequency."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from perilscope.config import (
    DEFAULT_WEIGHTS,
    VULNERABILITY_INDEX_COL,
    MEASURE_COLS,
    PAIR_KEYS,
    VulnerabilityWeights,
)
from perilscope.functions.building import inline_literals
from perilscope.functions.numbers import min_max_scale
from perilscope.operators.baseline import compute_pair_baseline
from perilscope.operators.ranking import (
    dense_rank_descending,
    descending_order,
    with_position,
)

# Maps each score column to the baseline column that is min-max scaled to 0..1 to produce it.
SCORE_SOURCE_COLUMNS = {
    "damage_score": "avg_damage",
    "deaths_score": "avg_deaths",
    "affected_score": "avg_affected",
    "frequency_score": "avg_events_per_year",
}
SCORE_COLUMNS = (
    *PAIR_KEYS,
    "total_events",
    *SCORE_SOURCE_COLUMNS.values(),
    VULNERABILITY_INDEX_COL,
    "risk_rank",
)


def _weighted_scores(
    financial_weight: Column, deaths_weight: Column
) -> dict[str, Column]:
    damage_score = col("damage_score")
    human_score = deaths_weight * col("deaths_score") + (1.0 - deaths_weight) * col(
        "affected_score"
    )
    severity = financial_weight * damage_score + (1.0 - financial_weight) * human_score
    return {
        "financial_vulnerability": damage_score,
        "human_vulnerability": human_score,
        "base_vulnerability": severity,
        VULNERABILITY_INDEX_COL: severity * col("frequency_score") * 100.0,
    }


def score_vulnerability(
    baseline_df: DataFrame,
    weights: VulnerabilityWeights = DEFAULT_WEIGHTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Scale, weight and rank a state-hazard baseline, partitioned by the `scope` columns.

    Severity is multiplied by scaled frequency, so the least frequent pairs have index 0 regardless of severity.
    """
    scope_window = Window.partitionBy(*scope)
    scaled_df = baseline_df.select(
        *scope,
        *PAIR_KEYS,
        "total_events",
        "avg_damage",
        col("avg_damage").alias("median_damage"),
        "avg_deaths",
        "avg_affected",
        "avg_events_per_year",
        *(
            min_max_scale(col(source_col), scope_window, if_constant=0.0).alias(
                score_col
            )
            for score_col, source_col in SCORE_SOURCE_COLUMNS.items()
        ),
    )
    scored_df = scaled_df.withColumns(
        _weighted_scores(lit(weights.financial), lit(weights.deaths))
    )
    return scored_df.withColumn(
        "risk_rank",
        dense_rank_descending(VULNERABILITY_INDEX_COL, scope).cast("double"),
    )


def score_districts(
    locations_df: DataFrame, weights: VulnerabilityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score and rank districts within each state, using their share of each event's impact.

    Args:
        locations_df: The output of `parse_locations` for events with parsed measures.
        weights: The component weights of the vulnerability index.
    """
    apportioned_exprs = (f"{name} * share AS {name}" for name in MEASURE_COLS)
    # Alias district as state and state as parent to reuse the state-level scoring logic.
    events_df = locations_df.filter("share IS NOT NULL").selectExpr(
        "state AS parent",
        "district AS state",
        "disaster_type",
        "start_year",
        *apportioned_exprs,
    )
    scored_df = score_vulnerability(
        compute_pair_baseline(events_df, scope=["parent"]), weights, ["parent"]
    )
    return scored_df.selectExpr(
        "parent AS state", "state AS district", *SCORE_COLUMNS[1:]
    )


def withhold_position(scores_df: DataFrame, position: int) -> DataFrame:
    """Drop the pair at the given ranking position without recomputing indexes or ranks."""
    numbered_df = with_position(scores_df, descending_order(VULNERABILITY_INDEX_COL))
    return numbered_df.filter(col("position") != position).drop("position")


def exclude_pairs(scores_df: DataFrame, excluded_pairs_df: DataFrame) -> DataFrame:
    """Drop the given state-hazard pairs without recomputing indexes or ranks."""
    return scores_df.join(excluded_pairs_df, list(PAIR_KEYS), "left_anti")


def weight_sensitivity(
    scores_df: DataFrame,
    financial_weights: Sequence[float] = (0.2, 0.4, 0.6, 0.8),
    deaths_weights: Sequence[float] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """Compute the range of each pair's index and rank over a grid of financial and deaths weights."""
    weight_grid = [
        {"financial": financial_weight, "deaths": deaths_weight}
        for financial_weight, deaths_weight in product(
            financial_weights, deaths_weights
        )
    ]
    return (
        scores_df.filter(isnotnull(VULNERABILITY_INDEX_COL))
        .select(
            *PAIR_KEYS,
            *SCORE_SOURCE_COLUMNS,
            inline_literals(weight_grid, "financial double, deaths double"),
        )
        .withColumns(_weighted_scores(col("financial"), col("deaths")))
        .withColumn(
            "rank",
            dense_rank_descending(VULNERABILITY_INDEX_COL, ["financial", "deaths"]),
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(VULNERABILITY_INDEX_COL).alias("min_index"),
            F.max(VULNERABILITY_INDEX_COL).alias("max_index"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            expr("int(count_if(rank <= 10)) AS top_ten_settings"),
        )
    )
