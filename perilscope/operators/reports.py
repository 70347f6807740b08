"""Reports on the vulnerability scores, the budget and the cleaned events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    try_divide,
    when,
)

from perilscope.config import VULNERABILITY_INDEX_COL, PAIR_KEYS
from perilscope.operators.budget import HIGH_PRIORITY_TIERS
from perilscope.operators.ranking import top_n_rows, descending_order, with_position
from perilscope.runtime import repartition_for_compute

# Maximum number of rows per chunk when exploding a yearly count into one row per event.
ROWS_PER_CHUNK = 100_000

_RANKING_COLUMNS = (*PAIR_KEYS, "total_events", VULNERABILITY_INDEX_COL, "risk_rank")


def total_risk_by_state(scores: DataFrame) -> DataFrame:
    """Rank states by total vulnerability index, highest first."""
    totals = scores.groupBy("state").agg(
        F.sum(VULNERABILITY_INDEX_COL).alias("total_state_risk")
    )
    return with_position(totals, descending_order("total_state_risk", ["state"]))


def top_hazard_per_state(scores: DataFrame) -> DataFrame:
    """Return the hazard with the highest vulnerability index in each state, including ties."""
    rank = F.rank().over(
        Window.partitionBy("state").orderBy(desc_nulls_last(VULNERABILITY_INDEX_COL))
    )
    return scores.select(
        *PAIR_KEYS, VULNERABILITY_INDEX_COL, rank.alias("hazard_rank")
    ).filter("hazard_rank = 1")


def _rank_pairs_by(baseline: DataFrame, measure: str, *extra_cols: str) -> DataFrame:
    return with_position(
        baseline.select(*PAIR_KEYS, measure, *extra_cols), descending_order(measure)
    )


def most_frequent_hazards(baseline: DataFrame) -> DataFrame:
    """Rank state-hazard pairs by events per active year, highest first."""
    return _rank_pairs_by(baseline, "avg_events_per_year")


def financial_exposure(baseline: DataFrame) -> DataFrame:
    """Rank state-hazard pairs by typical damage, highest first."""
    return _rank_pairs_by(baseline, "avg_damage")


def human_impact(baseline: DataFrame) -> DataFrame:
    """Rank state-hazard pairs by typical deaths, highest first, and include the number of people affected."""
    return _rank_pairs_by(baseline, "avg_deaths", "avg_affected")


def most_vulnerable(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` pairs with the highest vulnerability index."""
    return top_n_rows(
        scores.select(*_RANKING_COLUMNS), n, descending_order(VULNERABILITY_INDEX_COL)
    )


def least_vulnerable(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` pairs with the lowest vulnerability index."""
    return top_n_rows(
        scores.select(*_RANKING_COLUMNS),
        n,
        [asc_nulls_last(VULNERABILITY_INDEX_COL), *PAIR_KEYS],
    )


def vulnerability_tier(
    scores: DataFrame, medium: float = 40.0, high: float = 70.0
) -> DataFrame:
    """Assign each pair a risk tier by its index. Lower bounds are inclusive; a null index is low risk."""
    index = col(VULNERABILITY_INDEX_COL)
    tier = (
        when(index >= high, "High Risk")
        .when(index >= medium, "Medium Risk")
        .otherwise("Low Risk")
    )
    return scores.select(*PAIR_KEYS, VULNERABILITY_INDEX_COL, tier.alias("risks"))


def percent_of_state_risk(scores: DataFrame) -> DataFrame:
    """Compute each hazard's percentage of its state's total index, or null if that total is zero."""
    share = try_divide(
        VULNERABILITY_INDEX_COL,
        F.sum(VULNERABILITY_INDEX_COL).over(Window.partitionBy("state")),
    )
    return scores.select(
        *PAIR_KEYS,
        VULNERABILITY_INDEX_COL,
        F.round(share * 100.0, 2).alias("percent_of_state_risk"),
    )


def rolling_event_count(
    events: DataFrame, length: int = 5, by_years: bool = False
) -> DataFrame:
    """Compute a rolling count for each event over its pair's last `length` events or calendar years.

    With `by_years`, events with a null start year get a null count.

    A window over the events would put an entire pair into one task. The window runs over yearly
    counts instead, which are then exploded to one row per event in evenly distributed chunks.
    """
    year_window = Window.partitionBy(*PAIR_KEYS).orderBy(col("start_year").cast("long"))
    yearly_counts = events.groupBy(*PAIR_KEYS, "start_year").agg(
        count("*").alias("events")
    )
    yearly_counts = yearly_counts.withColumns(
        {
            "last_place": F.sum("events").over(year_window),
            "recent_events": F.sum("events").over(
                year_window.rangeBetween(1 - length, 0)
            ),
        }
    )
    chunk_starts = f"sequence(last_place - events + 1, last_place, {ROWS_PER_CHUNK})"
    row_numbers = f"sequence(chunk, least(chunk + {ROWS_PER_CHUNK - 1}, last_place))"
    rolling_count = (
        "IF(start_year IS NULL, NULL, recent_events)"
        if by_years
        else f"least(place, {length})"
    )
    return (
        repartition_for_compute(
            yearly_counts.selectExpr("*", f"explode({chunk_starts}) AS chunk"),
            *PAIR_KEYS,
            "chunk",
        )
        .selectExpr("*", f"explode({row_numbers}) AS place")
        .selectExpr(
            *PAIR_KEYS, "start_year", f"{rolling_count} AS rolling_{length}yr_events"
        )
    )


def state_budget_summary(budget: DataFrame, *by: str) -> DataFrame:
    """Compute each state's total reserve and unweighted mean occurrence probability."""
    return budget.groupBy("state", *by).agg(
        F.sum("recommended_budget").alias("total_required_budget"),
        avg("composite_prob").alias("avg_occurrence_probability"),
    )


def high_priority_risks(budget: DataFrame) -> DataFrame:
    """Return the budget rows in the two highest risk tiers, largest reserve first."""
    high_priority = budget.filter(col("risk_tier").isin(*HIGH_PRIORITY_TIERS))
    return with_position(high_priority, descending_order("recommended_budget"))


def tier_summary(budget: DataFrame) -> DataFrame:
    """Compute the pair count, total reserve and mean probability per non-empty tier, largest total first."""
    tier_totals = (
        budget.filter("risk_tier IS NOT NULL")
        .groupBy("risk_tier")
        .agg(
            count("*").alias("count"),
            F.sum("recommended_budget").alias("total_recommended_budget"),
            avg("composite_prob").alias("avg_composite_prob"),
        )
    )
    return with_position(
        tier_totals, descending_order("total_recommended_budget", ["risk_tier"])
    )
