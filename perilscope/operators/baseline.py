"""Historical baseline per state-hazard pair: typical impact, frequency and annual event probability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide

from perilscope.config import (
    AFFECTED_COL,
    DAMAGE_COL,
    DEATHS_COL,
    MEASURE_COLS,
    PAIR_KEYS,
)
from perilscope.functions.numbers import poisson_occurrence_probability
from perilscope.operators.imputation import (
    YEAR_COLUMN,
    compute_measure_stats,
    pivot_measure,
    count_measure_values,
)
from perilscope.runtime import materialize

# Median imputation does not change the median, so the fill value is also the pair's median
# after imputation.
_IMPUTED_MEDIAN_SQL = "fill_value"
_IMPUTED_MEAN_SQL = "coalesce((known_sum + missing_count * fill_value) / (known_count + missing_count), fill_value)"
_IMPACT_AGGREGATES = {
    DAMAGE_COL: ("avg_damage", _IMPUTED_MEDIAN_SQL),
    DEATHS_COL: ("avg_deaths", _IMPUTED_MEDIAN_SQL),
    AFFECTED_COL: ("avg_affected", _IMPUTED_MEAN_SQL),
}


def summarise_pairs(
    measure_stats: DataFrame,
    measures: Sequence[str] = MEASURE_COLS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pivot the measure and year statistics into one row per pair.

    Despite their names, `avg_damage` and `avg_deaths` are medians. `avg_events_per_year` averages
    over the years that had an event, so it is never below one.
    """
    impact_cols = [
        pivot_measure(measure, expression).alias(name)
        for measure, (name, expression) in _IMPACT_AGGREGATES.items()
        if measure in measures
    ]
    return measure_stats.groupBy(*scope, *PAIR_KEYS).agg(
        pivot_measure(YEAR_COLUMN, "known_count + missing_count").alias("total_events"),
        *impact_cols,
        pivot_measure(YEAR_COLUMN, "first_year").alias("first_year"),
        pivot_measure(YEAR_COLUMN, "last_year").alias("last_year"),
        pivot_measure(YEAR_COLUMN, "try_divide(known_count, active_years)").alias(
            "avg_events_per_year"
        ),
    )


def compute_pair_baseline(
    events: DataFrame, measures: Sequence[str] = MEASURE_COLS, scope: Sequence[str] = ()
) -> DataFrame:
    """Summarise selected events per pair in one pass, reading only the requested measures."""
    value_counts = materialize(
        count_measure_values(events, [*measures, YEAR_COLUMN], by=scope)
    )
    return summarise_pairs(compute_measure_stats(value_counts, scope), measures, scope)


def with_poisson_rate(pairs: DataFrame) -> DataFrame:
    """Add the event rate over each pair's own span of years, and the annual probability of an event."""
    years_observed = expr("bigint(last_year) - first_year + 1")
    rate = col("total_events") / years_observed
    return pairs.withColumns(
        {
            "years_observed": years_observed,
            "poisson_lambda": rate,
            "poisson_prob": poisson_occurrence_probability(rate),
        }
    )


def compute_occurrence_rates(events: DataFrame) -> DataFrame:
    """Compute event counts, year spans and Poisson rates per pair, from a batch or a stream."""
    return with_poisson_rate(
        events.groupBy(*PAIR_KEYS).agg(
            count("*").alias("total_events"),
            F.min(YEAR_COLUMN).alias("first_year"),
            F.max(YEAR_COLUMN).alias("last_year"),
        )
    )


def count_events_per_year(events: DataFrame) -> DataFrame:
    """Count dated events per pair and year. Years without an event have no row."""
    dated_events = events.filter(col(YEAR_COLUMN).isNotNull())
    return dated_events.groupBy(*PAIR_KEYS, YEAR_COLUMN).agg(
        count("*").alias("events_in_year")
    )


def compute_event_frequency(events: DataFrame) -> DataFrame:
    """Compute `avg_events_per_year` per pair, for callers that do not need the measures."""
    frequency = try_divide(count(YEAR_COLUMN), count_distinct(YEAR_COLUMN))
    return events.groupBy(*PAIR_KEYS).agg(frequency.alias("avg_events_per_year"))
