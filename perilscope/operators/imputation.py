"""Impute missing measures with the state-hazard pair's median, falling back to the overall median.

Everything is derived from one table of value counts over the event log. The counts are additive
across batches, and imputed totals can be computed from them without rescanning the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, struct

from perilscope.config import MEASURE_COLS, PAIR_KEYS, CleaningProfile
from perilscope.functions.building import quoted
from perilscope.operators.quantiles import (
    narrow_to_quantiles,
    explode_array_keys,
    weighted_quantile,
)
from perilscope.operators.selection import select_events
from perilscope.runtime import broadcast_if_small, materialize, stage

YEAR_COLUMN = "start_year"


def count_measure_values(
    events: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count how often each `value` of each column (`measure`) occurs per pair, including nulls."""
    keys = [*PAIR_KEYS, *by]
    aliases = {name: f"value_{index}" for index, name in enumerate(columns)}
    when_clauses = " ".join(
        f"WHEN grouping({alias}) THEN '{name}'" for name, alias in aliases.items()
    )
    # Grouping sets keep the measure name out of the key that is hashed for every event.
    return (
        events.selectExpr(
            *keys, *(f"double({name}) AS {alias}" for name, alias in aliases.items())
        )
        .groupingSets(
            [[*keys, alias] for alias in aliases.values()], *keys, *aliases.values()
        )
        .agg(expr(f"CASE 0 {when_clauses} END AS measure"), expr("count(*) AS weight"))
        .selectExpr(
            *keys,
            "measure",
            f"coalesce({', '.join(aliases.values())}) AS value",
            "weight",
        )
    )


def pivot_measure(measure: str, expression: str) -> Column:
    """Return an aggregate that extracts the value of `expression` for one measure from long-format rows."""
    return expr(f"max({expression}) FILTER (WHERE measure = '{measure}')")


def compute_measure_stats(
    value_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate stored or materialized value counts to one row per pair and measure.

    Each row has `known_count`, `missing_count`, `known_sum`, `pair_median` and the `fill_value` for
    the pair's missing values. If `YEAR_COLUMN` was counted, its rows have `first_year`, `last_year`
    and the number of `active_years`. Years are never imputed.

    Args:
        value_counts: One or more results of `count_measure_values`.
        scope: Columns that split the counts into groups, each with its own overall median. A row
            can belong to several groups if such a column is an array.
    """
    keys = [*scope, *PAIR_KEYS, "measure"]
    is_year = f"measure = '{YEAR_COLUMN}'"
    amounts = value_counts.selectExpr(
        *keys, "value", "weight", "value * weight AS amount"
    )
    measures = amounts.filter(f"NOT {is_year}")
    row_count = measures.count()
    narrowed = narrow_to_quantiles(measures, keys, [0.5], row_count).union(
        explode_array_keys(amounts.filter(is_year), keys)
    )
    pair_stats = materialize(
        narrowed.groupBy(*keys).agg(
            expr("sum(IF(value IS NULL, 0, weight)) AS known_count"),
            expr("sum(IF(value IS NULL, weight, 0)) AS missing_count"),
            expr("sum(amount) AS known_sum"),
            weighted_quantile(0.5).alias("pair_median"),
            expr(f"int(min(value) FILTER (WHERE {is_year})) AS first_year"),
            expr(f"int(max(value) FILTER (WHERE {is_year})) AS last_year"),
            expr(f"size(collect_set(value) FILTER (WHERE {is_year})) AS active_years"),
        )
    )

    # The overall median is computed after pair-level imputation, so each pair's median is weighted by its null count.
    overall_keys = [*scope, "measure"]
    array_keys = {
        key: array(key)
        for key in scope
        if value_counts.schema[key].dataType != pair_stats.schema[key].dataType
    }
    imputed_counts = pair_stats.selectExpr(
        *overall_keys, "pair_median AS value", "missing_count AS weight"
    ).withColumns(array_keys)
    combined_counts = (
        measures.select(imputed_counts.columns)
        .union(imputed_counts)
        .filter("value IS NOT NULL AND weight > 0")
        .filter(f"NOT {is_year}")
    )
    median = weighted_quantile(0.5).alias("overall_median")
    overall_medians = (
        narrow_to_quantiles(combined_counts, overall_keys, [0.5], row_count)
        .groupBy(*overall_keys)
        .agg(median)
    )
    return pair_stats.join(overall_medians, overall_keys, "left").selectExpr(
        "* EXCEPT (overall_median)",
        "coalesce(pair_median, overall_median) AS fill_value",
    )


def fill_measures(events: DataFrame, measure_stats: DataFrame) -> DataFrame:
    """Replace the null measures of selected events with the fill values from `compute_measure_stats`."""
    fill_values = measure_stats.groupBy(*PAIR_KEYS).agg(
        struct(
            *(pivot_measure(name, "fill_value").alias(name) for name in MEASURE_COLS)
        ).alias("_fills")
    )
    return (
        events.join(
            broadcast_if_small(materialize(fill_values)), list(PAIR_KEYS), "left"
        )
        .withColumns({name: coalesce(name, f"_fills.{name}") for name in MEASURE_COLS})
        .select(*map(quoted, events.columns))
    )


def impute_measures(selected_events: DataFrame) -> DataFrame:
    """Impute missing measures. The input is staged because it is read for both the medians and the output rows."""
    selected_events = stage(selected_events)
    return fill_measures(
        selected_events,
        compute_measure_stats(
            materialize(count_measure_values(selected_events, MEASURE_COLS))
        ),
    )


def clean_events(
    events: DataFrame, states: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Filter events by a cleaning profile, assign each a `state`, and parse and impute its measures."""
    return impute_measures(
        select_events(events, states, profile).drop("matched_states")
    )


def aggregate_imputed_totals(
    value_counts: DataFrame, measure_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute `event_count` and the `total` and `highest` value after imputation, per pair, `by` and measure."""
    known_totals = value_counts.groupBy(*PAIR_KEYS, *by, "measure").agg(
        expr("sum(weight) AS event_count"),
        expr("sum(weight) FILTER (WHERE value IS NULL) AS gaps"),
        expr("coalesce(sum(value * weight), 0) AS known_total"),
        expr("max(value) AS known_highest"),
    )
    fill_values = measure_stats.select(*PAIR_KEYS, "measure", "fill_value")
    return known_totals.join(fill_values, [*PAIR_KEYS, "measure"]).selectExpr(
        *PAIR_KEYS,
        *by,
        "measure",
        "event_count",
        "known_total + coalesce(gaps, 0) * fill_value AS total",
        "greatest(known_highest, IF(gaps > 0, fill_value, NULL)) AS highest",
    )


def audit_imputation(measure_stats: DataFrame) -> DataFrame:
    """Return the number of reported and imputed values, and the fill value used, per pair and measure."""
    return measure_stats.selectExpr(
        *PAIR_KEYS,
        "measure",
        "known_count",
        "IF(known_count > 0, missing_count, 0) AS filled_from_pair",
        "IF(known_count = 0 AND fill_value IS NOT NULL, missing_count, 0) AS filled_from_overall",
        "IF(missing_count > 0, fill_value, NULL) AS fill_value",
    )
