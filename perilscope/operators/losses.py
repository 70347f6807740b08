"""Aggregate imputed losses by year, decade and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    map_from_entries,
    sequence,
    struct,
)

from perilscope.config import (
    AFFECTED_COL,
    DAMAGE_COL,
    DEATHS_COL,
    DEFAULT_MODEL,
    MEASURE_COLS,
    PAIR_KEYS,
    BudgetModel,
)
from perilscope.functions.dates import decade
from perilscope.operators.baseline import summarise_pairs, with_poisson_rate
from perilscope.operators.budget import with_reserve, with_weather
from perilscope.operators.imputation import (
    YEAR_COLUMN,
    compute_measure_stats,
    aggregate_imputed_totals,
    pivot_measure,
    count_measure_values,
)
from perilscope.runtime import materialize


def _imputed_totals_by(
    selected_events: DataFrame, column: str, measures: Sequence[str]
) -> DataFrame:
    value_counts = materialize(
        count_measure_values(selected_events, measures, by=[column])
    )
    return aggregate_imputed_totals(
        value_counts, compute_measure_stats(value_counts), [column]
    )


def _yearly_damage(
    totals: DataFrame, keys: Sequence[str], common_span: bool
) -> DataFrame:
    """Return `events` and `loss` per key and `calendar_year`, zero-filling years without events.

    Years range from each key's first to its last, or over the range of all keys if `common_span` is set.
    """
    year_maps = (
        totals.filter(f"measure = '{DAMAGE_COL}' AND {YEAR_COLUMN} IS NOT NULL")
        .groupBy(*keys, YEAR_COLUMN)
        .agg(expr("struct(sum(event_count) AS events, sum(total) AS loss) AS figures"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct(YEAR_COLUMN, "figures"))).alias(
                "by_year"
            )
        )
    )
    first_year = expr("array_min(map_keys(by_year))")
    last_year = expr("array_max(map_keys(by_year))")
    if common_span:
        first_year = F.min(first_year).over(Window.partitionBy())
        last_year = F.max(last_year).over(Window.partitionBy())
    return (
        year_maps.withColumn("span", sequence(first_year, last_year))
        .withColumn("calendar_year", explode("span"))
        .selectExpr(
            *keys,
            "calendar_year",
            "coalesce(by_year[calendar_year].events, 0) AS events",
            "coalesce(by_year[calendar_year].loss, 0) AS loss",
        )
    )


def rolling_totals(selected_events: DataFrame, years: int = 5) -> DataFrame:
    """Compute rolling event counts and imputed damage over `years` calendar years, for every year a pair spans."""
    rolling_window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy("calendar_year")
        .rowsBetween(1 - years, 0)
    )
    return _yearly_damage(
        _imputed_totals_by(selected_events, YEAR_COLUMN, [DAMAGE_COL]),
        PAIR_KEYS,
        common_span=False,
    ).select(
        *PAIR_KEYS,
        "calendar_year",
        col("events").alias("events_in_year"),
        F.sum("events").over(rolling_window).alias(f"events_{years}yr"),
        F.sum("loss").over(rolling_window).alias(f"damage_{years}yr"),
    )


def loss_rollup(selected_events: DataFrame) -> DataFrame:
    """Compute a cube of event counts and imputed losses over state, hazard and decade.

    `rolled_up` is the grouping ID bitmask (state 4, hazard 2, decade 1), which distinguishes a
    subtotal from an unknown decade.
    """
    totals = _imputed_totals_by(
        selected_events.withColumn("decade", decade(col(YEAR_COLUMN))),
        "decade",
        MEASURE_COLS,
    )
    cube = totals.cube(*PAIR_KEYS, "decade").agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr(
            f"sum(event_count) FILTER (WHERE measure = '{DAMAGE_COL}') AS event_count"
        ),
        *(
            expr(f"sum(total) FILTER (WHERE measure = '{name}') AS {name}")
            for name in MEASURE_COLS
        ),
        pivot_measure(DAMAGE_COL, "highest").alias("worst_damage"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def apportion_losses(selected_events: DataFrame) -> DataFrame:
    """Allocate each event and its imputed impact equally among all of its matched states."""
    with_other_states = selected_events.withColumn(
        "other_states", expr("array_remove(matched_states, state)")
    )
    share_columns = {
        DAMAGE_COL: "damage_share",
        DEATHS_COL: "deaths_share",
        AFFECTED_COL: "affected_share",
    }
    single_measure_filter = f"FILTER (WHERE measure = '{DAMAGE_COL}')"
    return (
        _imputed_totals_by(with_other_states, "other_states", MEASURE_COLS)
        .selectExpr(
            "explode(array_append(other_states, state)) AS state",
            "size(other_states) + 1 AS sharers",
            "* EXCEPT (state)",
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr(f"sum(event_count) {single_measure_filter} AS events_named"),
            expr(f"sum(event_count / sharers) {single_measure_filter} AS event_share"),
            *(
                expr(
                    f"sum(total / sharers) FILTER (WHERE measure = '{measure}') AS {name}"
                )
                for measure, name in share_columns.items()
            ),
        )
    )


def loss_exceedance(selected_events: DataFrame) -> DataFrame:
    """Return each state's annual losses with their empirical exceedance probability and return period."""
    state_window = Window.partitionBy("state")
    exceedance_count = count("*").over(state_window.orderBy(desc("loss")))
    denominator = count("*").over(state_window) + 1
    return _yearly_damage(
        _imputed_totals_by(selected_events, YEAR_COLUMN, [DAMAGE_COL]),
        ["state"],
        common_span=True,
    ).select(
        "state",
        "calendar_year",
        col("loss").alias("annual_loss"),
        (exceedance_count / denominator).alias("exceedance_prob"),
        (denominator / exceedance_count).alias("return_period"),
    )


def reserve_adequacy(
    selected_events: DataFrame, weather: DataFrame, model: BudgetModel = DEFAULT_MODEL
) -> DataFrame:
    """Compare each pair's recommended budget with its losses in every year of the event log."""
    value_counts = materialize(
        count_measure_values(
            selected_events, [DAMAGE_COL, YEAR_COLUMN], by=[YEAR_COLUMN]
        )
    )
    measure_stats = materialize(compute_measure_stats(value_counts))
    baseline = with_poisson_rate(summarise_pairs(measure_stats, [DAMAGE_COL]))
    reserves = with_reserve(with_weather(baseline, weather), model).select(
        *PAIR_KEYS, "recommended_budget"
    )
    return (
        _yearly_damage(
            aggregate_imputed_totals(value_counts, measure_stats, [YEAR_COLUMN]),
            PAIR_KEYS,
            common_span=True,
        )
        .join(reserves.filter("recommended_budget IS NOT NULL"), list(PAIR_KEYS))
        .groupBy(*PAIR_KEYS, "recommended_budget")
        .agg(
            expr("avg(loss) AS mean_annual_loss"),
            expr("percentile(loss, 0.9D) AS p90_annual_loss"),
            expr("count_if(loss > recommended_budget) AS years_exceeded"),
            expr("count_if(loss <= recommended_budget) / count(*) AS coverage"),
            expr("greatest(max(loss) - recommended_budget, 0) AS worst_shortfall"),
        )
    )
