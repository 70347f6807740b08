"""Tests for losses, scenarios and observations, using inputs small enough to verify by hand."""

import math
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc, expr

from perilscope.config import BUDGET_PROFILE, HISTORICAL_PROFILE
from perilscope.functions.text import title_case
from perilscope.models.bias import fit_temperature_corrections
from perilscope.operators import losses, observations, scenarios
from perilscope.operators.backtest import backtest_budget, compute_calibration
from perilscope.operators.late_entry import project_late_entries
from perilscope.operators.linkage import find_duplicate_groups, deduplicate_disasters
from perilscope.operators.locations import find_frequent_locations
from perilscope.operators.pooling import pooled_reserves
from perilscope.operators.quality import find_damage_outliers
from perilscope.operators.selection import select_events
from perilscope.runtime import stage
from perilscope.sources.schemas import (
    EVENTS_SCHEMA,
    FORECASTS_SCHEMA,
    READINGS_SCHEMA,
    STATES_SCHEMA,
)
from tests.support import (
    assert_same_rows,
    event,
    make_fetch,
    make_df,
    slot,
    state,
    table,
    parse_timestamp,
)

KEY_SCHEMA = "state string, disaster_type string"
BASELINE_SCHEMA = (
    f"{KEY_SCHEMA}, avg_damage double, avg_events_per_year double, poisson_prob double"
)
ANOMALY_SCHEMA = (
    "state string, rain_anomaly double, temp_anomaly double, wind_anomaly double"
)


def compute_expected_reserve(
    probability, damage, per_year=1.0, severity=0.0, alpha=0.4, z_score=1.28
):
    composite_prob = min(probability * (1 + alpha * severity), 0.98)
    return composite_prob * damage * (0.95 + 0.85 * severity) * per_year * (1 + z_score)


@pytest.fixture(scope="module")
def floods(spark, states):
    """Return Assam floods. Missing damage is imputed as the median of 10, 30 and 50; event 4 also lists Rajasthan."""
    event_rows = [
        event(1, year=1999, damage=10, total_deaths="2", total_affected="4"),
        event(2, year=1999),
        event(3, year=None, damage=30),
        event(4, location="Assam, Rajasthan", year=2002, damage=50),
    ]
    return stage(
        select_events(
            make_df(spark, EVENTS_SCHEMA, event_rows), states, HISTORICAL_PROFILE
        )
    )


def test_rolling_totals_include_years_without_events(floods):
    expected = [
        (1999, 2, 2, 40.0),
        (2000, 0, 2, 40.0),
        (2001, 0, 2, 40.0),
        (2002, 1, 1, 50.0),
    ]
    assert_same_rows(
        losses.rolling_totals(floods, years=3).drop("state", "disaster_type"), expected
    )


def test_rollup_distinguishes_total_from_null_decade(floods):
    rollup_df = (
        losses.loss_rollup(floods)
        .filter("rolled_up >= 6")
        .drop("state", "disaster_type")
    )
    by_decade = [(6, 1990, 2, 40.0, 4.0, 8.0, 30.0), (6, 2000, 1, 50.0, 2.0, 4.0, 50.0)]
    by_decade += [(6, None, 1, 30.0, 2.0, 4.0, 30.0)]
    assert_same_rows(rollup_df, [*by_decade, (7, None, 4, 120.0, 8.0, 16.0, 50.0)])


def test_apportions_event_losses_equally_across_states(floods):
    expected = [
        ("Assam", "Flood", 4, 3.5, 95.0, 7.0, 14.0),
        ("Rajasthan", "Flood", 1, 0.5, 25.0, 1.0, 2.0),
    ]
    assert_same_rows(losses.apportion_losses(floods), expected)


def test_tied_annual_losses_have_same_exceedance_probability(floods):
    expected = [
        (2002, 50.0, 0.2, 5.0),
        (1999, 40.0, 0.4, 2.5),
        (2000, 0.0, 0.8, 1.25),
        (2001, 0.0, 0.8, 1.25),
    ]
    assert_same_rows(losses.loss_exceedance(floods).drop("state"), expected)


def test_reserve_adequacy_compares_reserve_with_each_annual_loss(spark, floods):
    zero_anomalies_df = table(spark, ANOMALY_SCHEMA, [("Assam", 0.0, 0.0, 0.0)])
    high_loss_df = floods.withColumn(
        "total_damage_usd", expr("IF(event_id = 4, 500, total_damage_usd)")
    )
    budget = compute_expected_reserve(1 - math.exp(-4 / 4), 30, per_year=1.5)
    expected = ("Assam", "Flood", budget, 135.0, 40 + 0.7 * 460, 1, 0.75, 500 - budget)
    assert_same_rows(
        losses.reserve_adequacy(high_loss_df, zero_anomalies_df), [expected]
    )


def test_backtest_uses_only_prior_years(floods):
    prob_2002 = 1 - math.exp(-2)
    prob_2003 = 1 - math.exp(-3 / 4)
    expected = [
        (2002, prob_2002, compute_expected_reserve(prob_2002, 10, 2), 1, 50.0, False),
        (2003, prob_2003, compute_expected_reserve(prob_2003, 30, 1.5), 0, 0.0, True),
    ]
    assert_same_rows(
        backtest_budget(floods, range(2002, 2004)).drop("state", "disaster_type"),
        expected,
    )


def test_calibration_assigns_probability_one_to_last_bin(spark):
    forecasts_df = table(
        spark,
        "poisson_prob double, occurred boolean",
        [(0.1, False), (0.15, True), (1.0, True)],
    )
    assert_same_rows(
        compute_calibration(forecasts_df),
        [(1, 2, 0.125, 0.5, (0.01 + 0.7225) / 2), (9, 1, 1.0, 1.0, 0.0)],
    )


def test_flags_outliers_outside_log_scale_iqr_fences(spark):
    damages = [1.0, 1.25, 10.0, 10.0, 20.0, 20.0, 20.0, 40.0, 40.0, 320.0, 321.0]
    rows = [(i, "Assam", "flood", damage) for i, damage in enumerate(damages)]
    rows += [
        (20 + i, "Odisha", "flood", damage)
        for i, damage in enumerate([5.0] * 8 + [1e9])
    ]
    outliers_df = find_damage_outliers(
        table(spark, f"event_id long, {KEY_SCHEMA}, total_damage_usd double", rows)
    )
    expected = [(0, 1.0, 1.25, 320.0, "low"), (10, 321.0, 1.25, 320.0, "high")]
    assert_same_rows(outliers_df.drop("state", "disaster_type"), expected)


def test_extreme_weather_caps_probability_and_swaps_tiers(spark):
    baseline_df = table(
        spark,
        BASELINE_SCHEMA,
        [("Assam", "flood", 100.0, 1.0, 0.8), ("Assam", "earthquake", 200.0, 1.0, 0.8)],
    )
    weather_df = table(spark, ANOMALY_SCHEMA, [("Assam", 0.25, 1.0, 1.0)])
    result_df = scenarios.budget_sensitivity(baseline_df, weather_df).filter(
        "alpha = 0.6 AND z_score = 0.84"
    )
    cases = {"calm": (0.0, 0, 0), "forecast": (0.25, 0, 0), "extreme": (1.0, 1, 2)}
    earthquake_reserve = compute_expected_reserve(0.8, 200, z_score=0.84)
    expected = [
        (
            0.6,
            0.84,
            name,
            compute_expected_reserve(0.8, 100, 1, severity, 0.6, 0.84)
            + earthquake_reserve,
            capped_count,
            1,
            tier_changes,
        )
        for name, (severity, capped_count, tier_changes) in cases.items()
    ]
    assert_same_rows(result_df, expected)


def test_month_without_normals_uses_fallback_weather(spark):
    baseline_df = table(spark, BASELINE_SCHEMA, [("Assam", "storm", 100.0, 2.0, 0.5)])
    schema = "state string, calendar_month int, normal_temp double, normal_rain double, normal_wind double"
    normals_df = table(spark, schema, [("Assam", 7, None, 9.0, 10.0)])
    outlook_df = scenarios.monthly_outlook(
        baseline_df, make_df(spark, STATES_SCHEMA, [state("Assam")]), normals_df
    )
    other_months = [
        ("Assam", month, 3, compute_expected_reserve(0.5, 100, 2, 0.5), 0.6)
        for month in range(1, 13)
        if month != 7
    ]
    assert_same_rows(
        outlook_df,
        [
            ("Assam", 7, 1, compute_expected_reserve(0.5, 100, 2, 1.0), 0.7),
            *other_months,
        ],
    )


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (1, 1, "2026-01-31 21:00", 10.0, 1.0, 2.0),
        (1, 1, "2026-01-31 21:00", 10.0, 1.0, 2.0),
        (2, 2, "2026-01-31 21:00", 14.0, math.nan, 4.0),
        (3, 1, "2026-02-01 03:00", 20.0, 0.5, None),
    ]
    columns = (
        "reading_id",
        "station_id",
        "observed_at",
        "temp_c",
        "rain_3h",
        "wind_speed",
    )
    parsed_rows = [(*row[:2], parse_timestamp(row[2]), *row[3:]) for row in rows]
    return make_df(
        spark,
        READINGS_SCHEMA,
        [dict(zip(columns, row, strict=True), city="Guwahati") for row in parsed_rows],
    )


def test_daily_and_monthly_weather_average_across_stations(states, readings):
    daily_df = observations.daily_city_weather(readings)
    expected_daily = [
        (date(2026, 1, 31), 2, 2, 12.0, 8.0, 3.0),
        (date(2026, 2, 1), 1, 1, 20.0, 4.0, None),
    ]
    assert_same_rows(daily_df.drop("city"), expected_daily)
    expected_monthly = [
        ("Assam", 1, 1, 8.0, 12.0, 3.0, 8.0, 20.0, 3.0),
        ("Assam", 2, 1, 4.0, 20.0, None, 8.0, 20.0, 3.0),
    ]
    assert_same_rows(observations.seasonal_normals(daily_df, states), expected_monthly)


def test_pre_event_weather_uses_three_day_window(spark, states, readings):
    event_rows = [
        event(day, year=2026, start_month=2, start_day=day) for day in (2, 3, 4)
    ]
    selected_df = select_events(
        make_df(spark, EVENTS_SCHEMA, event_rows), states, BUDGET_PROFILE
    )
    result_df = observations.join_pre_event_weather(
        selected_df, observations.daily_city_weather(readings), states
    )
    expected = [(2, 2, 12.0, 20.0, 3.0), (3, 1, 4.0, 20.0, None)]
    assert_same_rows(result_df.drop("state", "disaster_type", "start_date"), expected)


def test_forecast_errors_are_bucketed_by_lead_time(spark, readings):
    nine_pm_epoch = 1_769_893_200
    fetches = [
        make_fetch(
            fetch_id, [slot(temp, dt=nine_pm_epoch)], at=f"2026-01-31 {fetch_time}"
        )
        for fetch_id, (temp, fetch_time) in enumerate(
            [(15, "15:01"), (8, "18:00"), (12, "18:01"), (99, "21:01")]
        )
    ]
    errors_df = observations.error_by_lead(
        observations.compare_forecasts(
            make_df(spark, FORECASTS_SCHEMA, fetches), readings
        )
    )
    expected = [
        ("temp_c", 1, 2, 11.5, 12.0, 3.5, math.sqrt(12.5)),
        ("temp_c", 0, 1, 12.0, 12.0, 0.0, 0.0),
    ]
    assert_same_rows(errors_df.filter("measure = 'temp_c'"), expected)


def test_temperature_correction_splits_train_and_test_at_cutoff_date(spark):
    rows = [
        ("A", "temp_c", 0, parse_timestamp("2026-02-01"), float(x), 2.0 * x + 1)
        for x in range(10)
    ]
    rows += [
        ("A", "temp_c", 7, parse_timestamp("2026-02-20"), 1.0, 4.0),
        ("A", "temp_c", 0, parse_timestamp("2026-02-21"), 5.0, 9.0),
    ]
    rows += [
        ("A", "temp_c", 8, parse_timestamp("2026-02-01"), 0.0, 50.0),
        ("B", *rows[0][1:]),
    ]
    schema = "city string, measure string, slot int, valid_at timestamp_ntz, forecast double, observed double"
    corrections_df = fit_temperature_corrections(
        table(spark, schema, rows), date(2026, 2, 20)
    )
    assert_same_rows(
        corrections_df, [("A", 10, 2, 2.0, 1.0, math.sqrt(12.5), math.sqrt(2.5))]
    )


def test_deduplicates_disaster_when_first_report_is_filtered_out(spark, states):
    shared_fields = {"start_month": 2, "start_day": 1, "magnitude": 5.0}
    rows = [
        event(1, location="Assam, Odisha", damage=1, **shared_fields),
        event(2, damage=2, **shared_fields),
        event(3, damage=3, **shared_fields),
    ]
    rows += [event(7, damage=70, entered_at=parse_timestamp("2001-01-01"))]
    rows += [event(7, damage=7, entered_at=parse_timestamp("2002-01-01"))] * 2
    events_df = make_df(spark, EVENTS_SCHEMA, rows)
    deduplicated_df = deduplicate_disasters(
        select_events(events_df, states, BUDGET_PROFILE),
        find_duplicate_groups(events_df, states),
    )
    assert_same_rows(
        deduplicated_df.select("event_id", "total_damage_usd"), [(2, 2.0), (7, 7.0)]
    )


def test_finds_frequent_locations_in_high_cardinality_column(spark):
    location_expr = "IF(id % 200 = 0, 'Offshore', IF(id % 250 = 1, 'border', IF(id < 999, '', string(id))))"
    result_df = find_frequent_locations(
        spark.range(100_000).selectExpr(f"{location_expr} AS location")
    )
    assert_same_rows(result_df, [("offshore", 500, 100_000), ("", 990, 100_000)])


def test_title_case_capitalises_after_bracket_or_hyphen(spark):
    labels_df = table(
        spark,
        "label string",
        [("mass movement (wet)",), ("lake-breach d'été",), ("",), (None,)],
    )
    expected = [("Mass Movement (Wet)",), ("Lake-Breach D'Été",), ("",), (None,)]
    assert_same_rows(labels_df.select(title_case(col("label"))), expected)


def test_projects_recent_years_using_historical_development_factors(spark):
    entry_years_by_year = {
        2023: [2022, 2023, 2024, 2025],
        2024: [2024, 2024, 2025, 2026],
        2025: [2025, 2025],
        2026: [2026],
    }
    rows = [
        event(1, " FLOOD", year=year, entered_at=parse_timestamp(f"{entry_year}-12-31"))
        for year, entry_years in entry_years_by_year.items()
        for entry_year in entry_years
    ]
    rows += [
        event(
            2, "lake-breach", year=-(2**31), entered_at=parse_timestamp("2026-01-01")
        ),
        event(3, year=2025),
    ]
    expected = [
        ("Flood", 2023, 4, 0, 1.0, 4.0),
        ("Flood", 2024, 3, 1, 4 / 3, 4.0),
        ("Flood", 2025, 2, 0, 2.0, 4.0),
    ]
    expected += [("Lake-Breach", -(2**31), 0, 1, 1.0, 0.0)]
    assert_same_rows(
        project_late_entries(make_df(spark, EVENTS_SCHEMA, rows)), expected
    )


def test_pooled_reserves_match_annual_loss_quantiles(spark):
    def loss_quantile(rate, level):
        """Return the annual loss quantile at zero weather severity, for event losses 5, 10, 25 weighted 0.4, 0.5, 0.1."""
        means = (0.4 * rate, 0.5 * rate, 0.1 * rate)
        outcomes = []
        for counts in product(range(16), repeat=3):
            terms = (
                mean**n / math.factorial(n)
                for mean, n in zip(means, counts, strict=True)
            )
            probability = math.exp(-rate) * math.prod(terms)
            outcomes.append(
                (5 * counts[0] + 10 * counts[1] + 25 * counts[2], probability)
            )
        amounts, probabilities = zip(*sorted(outcomes), strict=True)
        return next(
            amount
            for amount, cdf in zip(amounts, accumulate(probabilities), strict=True)
            if cdf >= level
        )

    pairs = [
        ("A", "flood", 1.0, 7.0),
        ("A", "storm", 2.0, 8.0),
        ("B", "flood", 0.05, 1.0),
        ("C", "flood", None, None),
    ]
    reserves_df = table(
        spark, f"{KEY_SCHEMA}, poisson_lambda double, recommended_budget double", pairs
    ).selectExpr(
        "*",
        "0D weather_severity",
        "5D loss_low",
        "10D loss_medium",
        "25D loss_high",
        "9.5D expected_damage",
    )
    pooled_rows = pooled_reserves(reserves_df, "India").collect()
    expected_totals = [
        ("state", "A", 2, 15.0, 28.5),
        ("state", "B", 1, 1.0, 0.475),
        ("national", "India", 3, 16.0, 28.975),
    ]
    assert_same_rows([row[:5] for row in pooled_rows], expected_totals)
    for row in pooled_rows:
        assert (
            loss_quantile(row.mean_loss / 9.5, 0.89)
            <= row.reserve_90
            <= loss_quantile(row.mean_loss / 9.5, 0.91)
        )
        assert (
            loss_quantile(row.mean_loss / 9.5, 0.987)
            <= row.reserve_99
            <= loss_quantile(row.mean_loss / 9.5, 0.993)
        )
    assert_same_rows(
        pooled_reserves(reserves_df.orderBy(desc("disaster_type")), "India"),
        pooled_rows,
    )
