import math

import pytest
from pyspark.sql.functions import lit

from perilscope import runtime
from perilscope.config import (
    BUDGET_PROFILE,
    DAMAGE_COL,
    HISTORICAL_PROFILE,
    MEASURE_COLS,
    PAIR_KEYS,
)
from perilscope.jobs.intake import validate_event_log
from perilscope.operators.budget import compute_budget_baseline
from perilscope.operators.imputation import clean_events
from perilscope.operators.profiling import null_counts
from perilscope.operators.quality import null_counts_after_imputation
from perilscope.operators.selection import select_events
from perilscope.sources.schemas import EVENTS_SCHEMA, MissingColumnsError
from tests.support import assert_same_rows, collect_by_key, event, make_df

EVENT_LOG = [
    event(1, "Flood", "Assam", 2000, 10),
    event(2, "Flood", "upper ASSAM", 2000),
    event(3, "Flood", "Assam, Bihar", 2004, "unknown"),
    event(4, "Storm", "Odisha", 2001, 100),
    event(5, "Storm", "Odisha", 2003, 300),
    event(6, "Earthquake", "Rajasthan", 2002),
    event(7, "Flood", "Assam, Maharashtra", 2005, 40),
    event(8, " FLOOD ", "Tamil Nadu", 2006, 0),
    event(9, "Drought", "Assam", 2007, 5),
    event(10, "Flood", None, 2008, 5),
    event(11, "Flood", "Orissa", 2009, 5),
    event(12, country="INDIA"),
    event(13, disaster_group=None),
]
EXPECTED_IN_BOTH_PROFILES = [
    (1, "Assam", 10.0),
    (2, "Assam", 10.0),
    (3, "Assam", 10.0),
    (4, "Odisha", 100.0),
    (5, "Odisha", 300.0),
]


@pytest.mark.parametrize(
    ("profile", "own"),
    [
        (HISTORICAL_PROFILE, [(6, "Rajasthan", 25.0), (7, "Maharashtra", 40.0)]),
        (BUDGET_PROFILE, [(6, "Rajasthan", 10.0), (8, "Tamil Nadu", 0.0)]),
    ],
)
def test_global_median_includes_values_imputed_in_first_pass(
    spark, states, profile, own
):
    cleaned_df = clean_events(make_df(spark, EVENTS_SCHEMA, EVENT_LOG), states, profile)
    assert_same_rows(
        cleaned_df.select("event_id", "state", DAMAGE_COL),
        EXPECTED_IN_BOTH_PROFILES + own,
    )


def test_extra_columns_pass_through_with_broadcast_disabled(spark, states, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    extra_cols = ["desk.note", "hits", "mentions", "fills", "value", "name"]
    events = make_df(spark, EVENTS_SCHEMA, EVENT_LOG).select(
        "*", *(lit(name).alias(name) for name in extra_cols)
    )
    cleaned_df = clean_events(events, states, HISTORICAL_PROFILE)
    assert cleaned_df.columns[len(EVENTS_SCHEMA) :] == [*extra_cols, "state"]
    assert [row[len(EVENTS_SCHEMA) : -1] for row in cleaned_df.collect()] == [
        tuple(extra_cols)
    ] * 7


def test_missing_column_error_includes_column_name(spark, states):
    with pytest.raises(MissingColumnsError, match="total_deaths"):
        clean_events(
            make_df(spark, EVENTS_SCHEMA, EVENT_LOG).drop("total_deaths"),
            states,
            HISTORICAL_PROFILE,
        )


def test_null_counts_after_imputation_match_cleaned_events(spark, states):
    events = make_df(spark, EVENTS_SCHEMA, [*EVENT_LOG, event(14, magnitude=math.nan)])
    counts_df = null_counts_after_imputation(
        select_events(events, states, HISTORICAL_PROFILE), "clean"
    )
    assert_same_rows(
        counts_df,
        null_counts(
            clean_events(events, states, HISTORICAL_PROFILE), {"clean": "true"}
        ),
    )
    assert collect_by_key(counts_df, "column_name")["total_deaths"].null_count == 8


def test_null_year_events_count_toward_poisson_rate_but_not_yearly_average(
    spark, states
):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [*EVENT_LOG, event(14, year=None), event(15, "Storm", year=None)],
    )
    baseline = collect_by_key(
        compute_budget_baseline(events, states, measures=MEASURE_COLS), *PAIR_KEYS
    )
    floods = baseline["Assam", "flood"]
    assert (floods.total_events, floods.years_observed, floods.poisson_lambda) == (
        4,
        5,
        0.8,
    )
    assert floods.avg_events_per_year == 1.5
    assert baseline["Odisha", "storm"].avg_damage == 200
    assert baseline["Tamil Nadu", "flood"].poisson_prob == pytest.approx(
        1 - math.exp(-1)
    )
    assert baseline["Assam", "storm"][-6:] == (None,) * 6


def test_validation_reports_violations_and_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        event(1, start_month=2, start_day=29),
        event(2, hazard=None, location="\xa0 "),
        event(3, year=None, start_month=2, start_day=31),
        event(4, year=2001, start_month=2, start_day=29),
        event(5, damage="12d", total_deaths="-1"),
        event(6),
        event(6, damage=""),
    ]
    violations = validate_event_log(make_df(spark, EVENTS_SCHEMA, rows), str(tmp_path))
    expected = [
        (2, "missing_label", 1),
        (2, "missing_location", 1),
        (3, "missing_year", 1),
        (4, "impossible_date", 1),
    ]
    expected += [(5, "unreadable_measure", 1), (5, "negative_measure", 1)]
    expected += [(6, "repeated_id", 2), (6, "unreadable_measure", 1)]
    assert_same_rows(violations, expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/accepted"),
        make_df(spark, EVENTS_SCHEMA, rows[:1]),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("broken_rules"),
        make_df(spark, EVENTS_SCHEMA, rows[1:]),
    )
