"""Predict each pair's probability of an event next year with a gamma-Poisson model.

The budget model divides a pair's event count by the span from its first to its last event, so a
single event implies a rate of one per year. This model instead estimates each pair's share of all
events, using the full history with exponentially decaying weights. The expected total number of
events comes from the recent level across all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from perilscope.config import PAIR_KEYS
from perilscope.operators.backtest import (
    TEST_YEARS,
    backtest_occurrence,
    explode_test_years,
)
from perilscope.runtime import materialize

# Exponential decay factors, applied once per year of age.
SHARE_DECAY = 0.97
LEVEL_DECAY = 0.7

# Shape of the gamma prior: a pseudo-count of events added to every pair.
PRIOR_EVENTS = 0.1


def predict_occurrence(
    yearly_counts: DataFrame, test_years: range = TEST_YEARS
) -> DataFrame:
    """Return `predicted_prob` from earlier years and the outcome, per test year and pair with a history."""
    history = explode_test_years(materialize(yearly_counts), test_years)

    def decayed_count_sql(decay: float) -> str:
        weight = f"pow({decay}D, double(test_year) - 1 - start_year)"
        return f"sum(events_in_year * {weight}) FILTER (WHERE start_year < test_year)"

    effective_years = f"(1 - pow({LEVEL_DECAY}D, double(test_year) - min(start_year))) / {1 - LEVEL_DECAY}D"
    totals = history.groupBy("test_year").agg(
        expr(
            f"try_divide({decayed_count_sql(LEVEL_DECAY)}, {effective_years}) AS expected_events"
        ),
        expr(f"{decayed_count_sql(SHARE_DECAY)} AS all_events"),
    )
    pairs = backtest_occurrence(
        history, expr(f"{decayed_count_sql(SHARE_DECAY)} AS own_events")
    )
    exposure = "coalesce(try_divide(expected_events, all_events), 0)"
    return pairs.join(totals, "test_year").selectExpr(
        "test_year",
        *PAIR_KEYS,
        "occurred",
        "poisson_prob",
        f"1 - pow(1 + {exposure}, -(own_events + {PRIOR_EVENTS}D)) AS predicted_prob",
    )


def compute_brier_scores(predictions: DataFrame) -> DataFrame:
    """Compute the Brier scores of this model and of the budget's Poisson model, per test year."""
    return predictions.groupBy("test_year").agg(
        expr("count(*) AS pairs"),
        expr("avg(pow(predicted_prob - int(occurred), 2)) AS model_error"),
        expr("avg(pow(poisson_prob - int(occurred), 2)) AS poisson_error"),
    )
