"""Data quality checks for the event log, and reports on the effects of cleaning."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from perilscope.config import (
    BUDGET_PROFILE,
    DAMAGE_COL,
    HISTORICAL_PROFILE,
    MEASURE_COLS,
    PAIR_KEYS,
    RAW_MEASURE_COLS,
    CleaningProfile,
)
from perilscope.functions.dates import start_date
from perilscope.functions.numbers import parse_number
from perilscope.functions.text import is_blank
from perilscope.operators.imputation import compute_measure_stats, count_measure_values
from perilscope.operators.profiling import null_counts
from perilscope.operators.quantiles import (
    narrow_to_quantiles,
    count_values,
    weighted_quantile,
)
from perilscope.operators.selection import (
    cleaning_outcome,
    parse_measures,
    select_events,
    tag_states,
    count_unparseable_measures,
)
from perilscope.runtime import broadcast_if_small, materialize, stage
from perilscope.sources.schemas import REQUIRED_EVENT_COLUMNS, require_columns


def _row_rules() -> dict[str, Column]:
    """Return the violation condition of each row-level quality rule, keyed by rule name."""
    has_full_date = expr(
        "start_year IS NOT NULL AND start_month IS NOT NULL AND start_day IS NOT NULL"
    )
    signed_values = (
        when(raw_col.contains("-"), parse_number(raw_col))
        for raw_col in map(col, RAW_MEASURE_COLS)
    )
    return {
        "missing_label": expr(
            "country IS NULL OR disaster_group IS NULL OR disaster_type IS NULL"
        ),
        "missing_location": is_blank(col("location")),
        "missing_year": isnull("start_year"),
        "impossible_date": has_full_date & start_date().isNull(),
        "unreadable_measure": count_unparseable_measures() > 0,
        "negative_measure": least(*signed_values) < 0,
    }


def flag_rule_violations(events: DataFrame) -> DataFrame:
    """Add `broken_rules`, a comma-separated list of the quality rules each raw event violates."""
    require_columns(
        events,
        ("event_id", "start_month", "start_day", *REQUIRED_EVENT_COLUMNS),
        "The event log",
    )
    duplicate_ids = materialize(
        events.groupBy("event_id")
        .agg(expr("count(*) > 1 AS is_repeated"))
        .filter("is_repeated")
    )
    rules = _row_rules() | {"repeated_id": col("is_repeated")}
    violations = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    flagged = events.join(broadcast_if_small(duplicate_ids), "event_id", "left")
    return flagged.withColumn("broken_rules", violations).drop("is_repeated")


def count_violations(quarantined: DataFrame) -> DataFrame:
    """Count the violating rows per event ID and rule."""
    violations = quarantined.selectExpr(
        "event_id", "explode(split(broken_rules, ',')) AS rule_name"
    )
    return violations.groupBy("event_id", "rule_name").agg(
        count("*").alias("row_count")
    )


def cleaning_funnel(
    events: DataFrame, states: DataFrame, profiles: Mapping[str, CleaningProfile]
) -> DataFrame:
    """Count events and sum reported damage per profile and outcome (kept, or the first failed filter)."""
    outcomes = (
        struct(lit(name).alias("profile"), cleaning_outcome(profile).alias("outcome"))
        for name, profile in profiles.items()
    )
    return (
        parse_measures(tag_states(events, states))
        .select(inline(array(*outcomes)), DAMAGE_COL)
        .groupBy("profile", "outcome")
        .agg(
            expr("count(*) AS event_count"),
            expr(f"coalesce(sum({DAMAGE_COL}), 0) AS known_damage"),
        )
    )


def null_counts_after_imputation(
    selected_events: DataFrame, stage_name: str
) -> DataFrame:
    """Derive the post-imputation `null_counts` of the selected events without computing medians.

    Imputation fills every null in a measure, unless the column is entirely null and so stays unchanged.
    """
    counts = null_counts(selected_events.drop("matched_states"), {stage_name: "true"})
    is_imputable = col("column_name").isin(*MEASURE_COLS) & expr(
        "null_count < total_rows"
    )
    return counts.withColumn(
        "null_count", when(is_imputable, 0).otherwise(col("null_count"))
    )


def compare_profiles(
    events: DataFrame, states: DataFrame, profile: CleaningProfile = HISTORICAL_PROFILE
) -> DataFrame:
    """Reconcile each pair's event count and typical damage between the historical and budget profiles.

    A single pass selects the events that either run keeps and flags the runs each event belongs to.
    """
    flagged = events.withColumn(
        "exact_label", col("disaster_type").isin(*profile.hazards)
    )
    candidates = select_events(
        flagged, states, replace(profile, lenient_labels=True, single_state=False)
    )
    candidates = candidates.withColumn("one_state", size("matched_states") == 1)
    value_counts = materialize(
        count_measure_values(candidates, [DAMAGE_COL], by=["exact_label", "one_state"])
    )

    unpivot_runs_sql = (
        "stack(2, 'vulnerability', exact_label, 'budget', one_state) AS (run, kept)"
    )
    damages = (
        compute_measure_stats(
            value_counts.selectExpr("*", unpivot_runs_sql).filter("kept"), scope=["run"]
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr(
                "max(fill_value) FILTER (WHERE run = 'vulnerability') AS vulnerability_damage"
            ),
            expr("max(fill_value) FILTER (WHERE run = 'budget') AS budget_damage"),
        )
    )
    event_counts = value_counts.groupBy(*PAIR_KEYS).agg(
        expr("sum(IF(exact_label, weight, 0)) AS vulnerability_count"),
        expr("sum(IF(one_state, weight, 0)) AS budget_count"),
        expr("sum(IF(exact_label AND NOT one_state, weight, 0)) AS multi_state_events"),
        expr("sum(IF(one_state AND NOT exact_label, weight, 0)) AS relabelled_events"),
    )
    return event_counts.join(damages, list(PAIR_KEYS))


def select_reported_damages(
    events: DataFrame, states: DataFrame, profile: CleaningProfile = BUDGET_PROFILE
) -> DataFrame:
    """Return the selected events with a positive reported damage."""
    return select_events(events, states, profile).filter(col(DAMAGE_COL) > 0)


def find_damage_outliers(
    reported_damages: DataFrame, min_events: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return damages more than `iqr_multiplier` IQRs outside their pair's quartiles, on a log scale."""
    damages = stage(reported_damages.select("event_id", *PAIR_KEYS, DAMAGE_COL))
    value_counts = count_values(damages, PAIR_KEYS, DAMAGE_COL)
    q1 = weighted_quantile(0.25)
    q3 = weighted_quantile(0.75)
    fence_factor = F.pow(q3 / q1, iqr_multiplier)
    fences = materialize(
        narrow_to_quantiles(value_counts, PAIR_KEYS, [0.25, 0.75])
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("weight").alias("events"),
            (q1 / fence_factor).alias("low_fence"),
            (q3 * fence_factor).alias("high_fence"),
        )
        .filter(col("events") >= min_events)
    )
    side_sql = f"CASE WHEN {DAMAGE_COL} < low_fence THEN 'low' WHEN {DAMAGE_COL} > high_fence THEN 'high' END"
    return (
        damages.join(broadcast_if_small(fences), list(PAIR_KEYS))
        .selectExpr(*damages.columns, "low_fence", "high_fence", f"{side_sql} AS side")
        .filter("side IS NOT NULL")
    )
