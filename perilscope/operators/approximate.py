"""Approximate quantiles from mergeable sketches, in one pass and with a bounded shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
)

from perilscope.config import BUDGET_PROFILE, DAMAGE_COL, PAIR_KEYS, CleaningProfile
from perilscope.functions.building import nested_literal
from perilscope.functions.dates import decade
from perilscope.operators.baseline import with_poisson_rate
from perilscope.operators.quantiles import weighted_quantile
from perilscope.operators.selection import hazard_label, parse_measures
from perilscope.runtime import materialize

# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Number of evenly spaced quantiles representing a pair in the overall median. The middle one is its median.
_NUM_QUANTILE_POINTS = 101


def compute_approximate_baseline(selected_events: DataFrame) -> DataFrame:
    """Compute a budget baseline whose damage medians have a rank error of at most one percent.

    Counts and frequencies are exact. Pairs with no reported damage fall back to the overall median,
    which is estimated from evenly spaced quantiles of each of the other pairs.
    """
    probabilities = [
        (i + 0.5) / _NUM_QUANTILE_POINTS for i in range(_NUM_QUANTILE_POINTS)
    ]
    quantiles = percentile_approx(
        DAMAGE_COL, nested_literal(probabilities, "array<double>"), SKETCH_ACCURACY
    )
    pairs = materialize(
        selected_events.groupBy(*PAIR_KEYS)
        .agg(
            expr("count(*) AS total_events"),
            expr("min(start_year) AS first_year"),
            expr("max(start_year) AS last_year"),
            expr(
                "try_divide(count(start_year), size(collect_set(start_year))) AS avg_events_per_year"
            ),
            count(DAMAGE_COL).alias("known_count"),
            quantiles.alias("outline"),
        )
        .withColumn("pair_median", col("outline")[_NUM_QUANTILE_POINTS // 2])
    )
    observed_values = pairs.selectExpr(
        "explode(outline) AS value", "known_count AS weight"
    )
    imputed_values = pairs.selectExpr(
        "pair_median AS value",
        f"(total_events - known_count) * {_NUM_QUANTILE_POINTS} AS weight",
    )
    overall_median = (
        observed_values.unionByName(imputed_values).agg(weighted_quantile(0.5)).scalar()
    )
    baseline = pairs.withColumn("avg_damage", coalesce("pair_median", overall_median))
    return with_poisson_rate(baseline.drop("known_count", "outline", "pair_median"))


def compute_damage_quantiles(
    events: DataFrame, profile: CleaningProfile = BUDGET_PROFILE
) -> DataFrame:
    """Compute worldwide p50, p90 and p99 of reported damage, per decade and hazard in the profile's group.

    The `unknown` period covers undated events, and `all` covers every event.
    """
    period = coalesce(
        decade(col("start_year").cast("long")).cast("string"), lit("unknown")
    )
    labelled_events = events.filter(
        (col("disaster_group") == profile.group) & isnotnull("disaster_type")
    )
    return (
        parse_measures(labelled_events)
        .select(
            hazard_label(profile).alias("disaster_type"),
            period.alias("period"),
            DAMAGE_COL,
        )
        .withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("disaster_type", "period")
        .agg(
            count(DAMAGE_COL).alias("event_count"),
            percentile_approx(DAMAGE_COL, [0.5, 0.9, 0.99], SKETCH_ACCURACY).alias(
                "found"
            ),
        )
        .filter("event_count > 0")
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )
