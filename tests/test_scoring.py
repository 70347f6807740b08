"""Tests for the vulnerability index, budget model and reports, using small tables with known results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from perilscope.config import (
    VULNERABILITY_INDEX_COL,
    PAIR_KEYS,
    BudgetModel,
    VulnerabilityWeights,
)
from perilscope.functions.numbers import poisson_occurrence_probability
from perilscope.operators import reports
from perilscope.operators.budget import build_budget, with_priority, with_reserve
from perilscope.operators.scenarios import allocate_fund
from perilscope.operators.vulnerability import (
    score_vulnerability,
    exclude_pairs,
    withhold_position,
)
from perilscope.sources.schemas import EVENTS_SCHEMA, FORECASTS_SCHEMA
from tests.support import assert_same_rows, collect_by_key, event, make_df, table

KEY_SCHEMA = "state string, disaster_type string"
METRICS_SCHEMA = f"{KEY_SCHEMA}, avg_damage double, avg_deaths double, avg_affected double, avg_events_per_year double"


def baseline(spark, rows):
    return table(spark, METRICS_SCHEMA, rows).withColumn("total_events", lit(1))


def test_vulnerability_index_matches_known_values(spark):
    cases = [
        (
            "Odisha",
            "Storm",
            760000,
            12,
            3533083.6153846155,
            13 / 7,
            40.70013376117313,
            1.0,
        ),
        (
            "Maharashtra",
            "Flood",
            1377000,
            62,
            3735499.3076923075,
            13 / 9,
            31.176655029215876,
            2.0,
        ),
        (
            "Uttar Pradesh",
            "Extreme temperature",
            125000,
            122.5,
            25,
            20 / 13,
            1.9499307430166504,
            3.0,
        ),
        (
            "Uttar Pradesh",
            "Storm",
            25000,
            42,
            1537.6875,
            8 / 5,
            0.035580204698894266,
            4.0,
        ),
        ("Rajasthan", "Storm", 125000, 7, 10000, 1, 0.0, 5.0),
        ("Odisha", "Flood", 2050000, 47, 1263810, 1, 0.0, 5.0),
        ("Tamil Nadu", "Earthquake", 1022800, 16389, 654512, 1, 0.0, 5.0),
    ]
    scored_df = score_vulnerability(baseline(spark, [row[:6] for row in cases]))
    assert_same_rows(
        scored_df.select(*PAIR_KEYS, VULNERABILITY_INDEX_COL, "risk_rank"),
        [row[:2] + row[6:] for row in cases],
    )


def test_constant_metrics_score_zero_and_nulls_propagate_to_rank(spark):
    rows = [
        ("A", "Flood", 1, 5, 5, 1),
        ("B", "Flood", 3, 5, 5, 2),
        ("C", "Flood", 2, None, 5, None),
    ]
    scored_df = score_vulnerability(
        baseline(spark, rows), VulnerabilityWeights(financial=0.25)
    )
    expected = [("A", 0.0, 0.0, 2.0), ("B", 0.0, 25.0, 1.0), ("C", 0.0, None, None)]
    assert_same_rows(
        scored_df.select("state", "deaths_score", VULNERABILITY_INDEX_COL, "risk_rank"),
        expected,
    )


def compute_reserves(spark, rows, **model_params):
    pairs_df = table(
        spark,
        f"{KEY_SCHEMA}, rate double, avg_damage double, weather_severity double",
        rows,
    )
    pairs_df = pairs_df.withColumns(
        {
            "poisson_prob": poisson_occurrence_probability(col("rate")),
            "avg_events_per_year": lit(1.0),
        }
    )
    return with_priority(with_reserve(pairs_df, BudgetModel(**model_params)))


def test_budget_matches_known_values(spark):
    cases = [
        (
            "Odisha",
            "Storm",
            11 / 8,
            8360000 / 7,
            0.073,
            2119135.268967357,
            100.0,
            "Critical",
        ),
        ("Odisha", "Flood", 3 / 7, 2050000, 0, 1547715.1528448542, 32.7, "Medium"),
        ("Tamil Nadu", "Earthquake", 1, 1022800, 0, 1400390.2777962927, 54.1, "High"),
        (
            "Tamil Nadu",
            "Storm",
            6 / 13,
            487812.5,
            0.048,
            415209.36878091854,
            9.1,
            "Low",
        ),
        (
            "Rajasthan",
            "Extreme Temperature",
            1,
            150000,
            0.447,
            338923.3281323455,
            15.0,
            "Low",
        ),
        ("Assam", "Earthquake", 3 / 11, 75000, 0, 38776.75218109287, 0.0, "Low"),
    ]
    budget_df = compute_reserves(spark, [row[:5] for row in cases])
    expected = [row[:2] + row[5:] for row in cases]
    assert_same_rows(
        budget_df.select(
            *PAIR_KEYS, "recommended_budget", "priority_score", "risk_tier"
        ),
        expected,
    )


def test_reserves_handle_probability_cap_zero_damage_and_nulls(spark):
    rows = [("capped", "x", 9, 100, 1), ("harmless", "x", 9, 0, 0)]
    rows += [("unknown", "x", 9, None, 0), ("blind", "x", 9, 5, None)]
    result_df = compute_reserves(spark, rows, z_score=2.0).select(
        "state", "composite_prob", "expected_damage", "risk_load_factor"
    )
    expected = [
        ("capped", 0.98, 180.0, 3.0),
        ("harmless", 0.98, 0.0, 1.0),
        ("unknown", 0.98, None, None),
    ]
    assert_same_rows(result_df, [*expected, ("blind", None, None, 3.0)])


def test_priority_is_null_for_single_pair(spark, states):
    events_df = make_df(
        spark, EVENTS_SCHEMA, [event(1, "extreme temperature", damage=10)]
    )
    fetches_df = make_df(spark, FORECASTS_SCHEMA, [])
    [row] = build_budget(
        events_df, states, fetches_df, datetime(2026, 3, 8, 2, 30, 59)
    ).collect()
    assert (row.disaster_type, row.weather_severity) == (
        "Extreme Temperature",
        pytest.approx(2 / 3),
    )
    assert (row.priority_score, row.risk_tier, row.last_updated) == (
        None,
        None,
        "2026-03-08 02:30",
    )


@pytest.fixture
def scores(spark):
    rows = [
        ("A", "Flood", 70),
        ("A", "Storm", 40),
        ("A", "Quake", None),
        ("B", "Flood", 0),
        ("B", "Storm", 0),
    ]
    return table(
        spark,
        f"{KEY_SCHEMA}, {VULNERABILITY_INDEX_COL} double",
        [*rows, ("C", "Flood", None), ("D", "Flood", 39.9)],
    )


def test_top_hazards_keep_ties_and_unscored_states(scores):
    expected = [
        ("A", "Flood"),
        ("B", "Flood"),
        ("B", "Storm"),
        ("C", "Flood"),
        ("D", "Flood"),
    ]
    assert_same_rows(reports.top_hazard_per_state(scores).select(*PAIR_KEYS), expected)


def test_risk_share_is_null_when_state_total_is_zero(scores):
    shares = collect_by_key(reports.percent_of_state_risk(scores), *PAIR_KEYS)
    assert [shares[name, "Flood"].percent_of_state_risk for name in "ABCD"] == [
        63.64,
        None,
        None,
        100,
    ]


def test_risk_tier_lower_bounds_are_inclusive(scores):
    tiers = {
        row[VULNERABILITY_INDEX_COL]: row.risks
        for row in reports.vulnerability_tier(scores).collect()
    }
    assert tiers == {
        70: "High Risk",
        40: "Medium Risk",
        39.9: "Low Risk",
        0: "Low Risk",
        None: "Low Risk",
    }


def test_excludes_pair_by_position_or_key(spark, scores):
    assert_same_rows(
        withhold_position(scores, 5),
        exclude_pairs(scores, table(spark, KEY_SCHEMA, [("B", "Storm")])),
    )
    assert_same_rows(withhold_position(scores, 12), scores)


@pytest.mark.parametrize(
    ("by_years", "counts"),
    [(False, [1, 2, 3, 4, 5, 5, 5, 5]), (True, [None, 1, 3, 3, 3, 4, 1, 1])],
)
def test_rolling_counts_are_exploded_in_chunks(spark, monkeypatch, by_years, counts):
    monkeypatch.setattr(reports, "ROWS_PER_CHUNK", 2)
    years = [None, 1990, 2000, 2000, 2000, 2001, 2010, 2020]
    events_df = table(
        spark, f"{KEY_SCHEMA}, start_year int", [("A", "Flood", year) for year in years]
    )
    result_df = reports.rolling_event_count(events_df, by_years=by_years).select(
        "start_year", "rolling_5yr_events"
    )
    assert_same_rows(result_df, zip(years, counts, strict=True))


def test_fund_allocation_redistributes_surplus_from_small_budgets(spark):
    rows = [
        ("A", "x", 0.5, 10),
        ("B", "x", 0.5, 100),
        ("C", "x", 0.25, 90),
        ("D", "x", 0.9, 0),
        ("E", "x", None, None),
    ]
    budget_df = table(
        spark, f"{KEY_SCHEMA}, composite_prob double, recommended_budget double", rows
    )
    assert_same_rows(
        allocate_fund(budget_df).select("state", "allocation"),
        [("A", 10.0), ("B", 60.0), ("C", 30.0)],
    )
    assert_same_rows(allocate_fund(budget_df, 1.0).select("funded_share"), [(1.0,)] * 3)
