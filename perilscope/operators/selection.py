"""Row-level cleaning of the event log. Events are never aggregated, so batches can be processed independently."""

from dataclasses import replace
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from perilscope.config import (
    DAMAGE_COL,
    MEASURE_COLS,
    RAW_DAMAGE_COL,
    RAW_MEASURE_COLS,
    CleaningProfile,
    Settings,
)
from perilscope.functions.building import nested_literal
from perilscope.functions.numbers import finite, parse_number
from perilscope.functions.text import normalize_label
from perilscope.operators.matching import find_mentions
from perilscope.runtime import stage
from perilscope.sources.schemas import EVENT_LABEL_COLUMNS, require_columns

KEPT = "kept"


def tag_states(events: DataFrame, states: DataFrame) -> DataFrame:
    """Add `matched_states`: the states in the event's country that are mentioned in its location.

    Names match anywhere in the text, case-insensitively. The array is sorted by `match_priority`.
    """
    state_lookup = states.selectExpr(
        "country", "state AS name", "struct(match_priority, state) AS entry"
    )
    tagged = find_mentions(events, col("location"), state_lookup, into="matched_states")
    return tagged.withColumn("matched_states", expr("matched_states.state"))


def filter_unmatched_events(events: DataFrame, states: DataFrame) -> DataFrame:
    """Keep events whose location is non-null but matches no known state."""
    tagged = tag_states(events.filter("location IS NOT NULL"), states)
    return tagged.filter("size(matched_states) = 0").drop("matched_states")


def parse_measures(events: DataFrame) -> DataFrame:
    """Convert damage, deaths and people affected to finite doubles or null."""
    events = events.withColumnRenamed(RAW_DAMAGE_COL, DAMAGE_COL)
    dtypes = dict(events.dtypes)

    def to_double(name: str) -> Column:
        value = col(name)
        return (
            parse_number(value)
            if dtypes[name] == "string"
            else finite(value.cast("double"))
        )

    return events.withColumns({name: to_double(name) for name in MEASURE_COLS})


def count_unparseable_measures() -> Column:
    """Count a raw event's non-null measures that cannot be parsed as numbers."""
    raw_cols = map(col, RAW_MEASURE_COLS)
    return reduce(
        add,
        (
            (raw_col.isNotNull() & parse_number(raw_col).isNull()).cast("int")
            for raw_col in raw_cols
        ),
    )


def hazard_label(profile: CleaningProfile) -> Column:
    """Return the event's hazard label, normalized if the profile uses lenient labels."""
    label = col("disaster_type")
    if not profile.lenient_labels:
        return label
    # Fast path: nearly all labels use the standard spelling, and a map lookup is cheaper than normalizing.
    label_lookup = dict(zip(profile.hazards, profile.labels, strict=True))
    return coalesce(
        nested_literal(label_lookup, "map<string, string>")[label],
        normalize_label(label),
    )


def _label_filters(profile: CleaningProfile) -> dict[str, Column]:
    """Return the conditions an event's labels must satisfy, keyed by rejection reason."""
    country = col("country")
    return {
        "other_country": (
            country.isNotNull()
            if profile.country is None
            else country == profile.country
        ),
        "not_natural": col("disaster_group") == profile.group,
        "other_hazard": hazard_label(profile).isin(*profile.labels),
    }


def cleaning_outcome(profile: CleaningProfile) -> Column:
    """Return an event's first rejection reason under the profile, or `KEPT`. Requires `matched_states`."""
    state_count = size("matched_states")
    filters = _label_filters(profile) | {"no_state": state_count > 0}
    if profile.single_state:
        filters["several_states"] = state_count == 1
    rejections = (
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in filters.items()
    )
    return coalesce(*rejections, lit(KEPT))


def filter_by_labels(events: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Keep events that match the profile's country, disaster group and hazards."""
    return events.filter(reduce(and_, _label_filters(profile).values()))


def select_events(
    events: DataFrame, states: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Filter events by a profile, parse their measures, and add `matched_states` and `state`.

    Null measures are not imputed, and all other columns pass through.
    """
    events = events.withColumnRenamed(RAW_DAMAGE_COL, DAMAGE_COL)
    require_columns(
        events, (*EVENT_LABEL_COLUMNS, "start_year", *MEASURE_COLS), "The event log"
    )
    if profile.country is not None:
        states = states.filter(col("country") == profile.country)

    tagged = tag_states(filter_by_labels(events, profile), states)
    # `explode` both selects the state and drops events without one, so the match is evaluated only once.
    state_array_sql = (
        "IF(size(matched_states) = 1, matched_states, NULL)"
        if profile.single_state
        else "slice(matched_states, 1, 1)"
    )
    matched_events = tagged.selectExpr("*", f"explode({state_array_sql}) AS state")
    return parse_measures(matched_events).withColumn(
        "disaster_type", hazard_label(profile)
    )


def select_for_both_runs(
    events: DataFrame, states: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Select the events for the historical and budget runs from a single staged pass over the event log."""
    with_raw_label = events.withColumn("_exact_label", col("disaster_type"))
    candidates = stage(
        select_events(
            with_raw_label, states, replace(settings.budget_profile, single_state=False)
        )
    )
    historical = filter_by_labels(
        candidates.withColumn("disaster_type", col("_exact_label")),
        settings.historical_profile,
    )
    return historical.drop("_exact_label"), candidates.filter(
        "size(matched_states) = 1"
    ).drop("_exact_label")
