import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from perilscope.functions.dates import decade, from_epoch_seconds, start_date
from perilscope.functions.numbers import clip, finite, parse_number, parse_whole_number
from perilscope.functions.text import (
    clean_column_name,
    is_blank,
    normalize_label,
    snake_case,
)
from perilscope.operators.budget import risk_tier
from perilscope.sources.schemas import DOUBLE, EVENTS_SCHEMA, INT, TEXT, build_schema
from tests.support import make_df, parse_timestamp


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function maps each dict key to its value, with ANSI mode on and off."""

    def assert_mapping(column_fn, data_type, cases):
        df = make_df(
            spark, build_schema(x=data_type), [{"x": value} for value in cases]
        )
        assert [row[0] for row in df.select(column_fn(col("x"))).collect()] == list(
            cases.values()
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_mapping
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_number_is_strict(check):
    valid = {
        "120": 120,
        " 1.20e+03\t\n": 1200,
        "5.": 5,
        ".5": 0.5,
        "-99": -99,
        "+0": 0,
        "1E-2": 0.01,
        "\v7\f": 7,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1,250",
        "12d",
        "1f",
        "0x1F",
        "0x1p3",
        "~300",
    ]
    invalid += ["1e999", "1 2", "\xa012", "١٢", "12\x00", "--1", "12\u2028"]
    check(parse_number, TEXT, valid | dict.fromkeys(invalid))


def test_parse_whole_number_accepts_only_int32_values(check):
    cases = {
        "1998": 1998,
        "1998.0": 1998,
        "2e3": 2000,
        "1998.5": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    check(parse_whole_number, TEXT, cases | {"1e300": None, "x": None})


def test_finite_replaces_only_nan_and_infinity_with_null(check):
    check(
        finite,
        DOUBLE,
        {
            1.5: 1.5,
            -1.7e308: -1.7e308,
            math.inf: None,
            -math.inf: None,
            math.nan: None,
            None: None,
        },
    )


def test_clip_preserves_null(check):
    check(
        lambda value: clip(value, 0.0, 1.0),
        DOUBLE,
        {-1.0: 0, 0.3: 0.3, 7.0: 1, None: None},
    )


def test_risk_tier_upper_bounds_are_inclusive(check):
    cases = {
        0.0: "Low",
        15.0: "Low",
        15.1: "Medium",
        40.0: "Medium",
        70.0: "High",
        70.1: "Critical",
        None: None,
    }
    check(risk_tier, DOUBLE, cases)


def test_trims_unicode_whitespace_from_labels(check):
    check(
        normalize_label,
        TEXT,
        {"\t FLOOD\xa0\n": "flood", "\u3000Extreme  Heat": "extreme  heat", None: None},
    )
    check(
        is_blank,
        TEXT,
        {None: True, "": True, " \xa0\u2003\n": True, " x ": False, "\u200b": False},
    )


def test_normalizes_column_names_to_snake_case(check):
    cases = {
        "Région / Zone": "région_zone",
        " DESK__NOTE ": "desk_note",
        "Area (km²)": "area_km²",
        "?!": "",
    }
    check(
        clean_column_name, TEXT, cases | {"Total Damage ('000 US$)": "total_damage_usd"}
    )
    assert {raw_name: snake_case(raw_name) for raw_name in cases} == cases


def test_decades_round_down(check):
    check(decade, INT, {1999: 1990, 2000: 2000, -1: -10, None: None})


def test_epoch_seconds_are_utc(check):
    cases = {
        0.0: parse_timestamp("1970-01-01"),
        1772937000.0: parse_timestamp("2026-03-08 02:30"),
        1e18: None,
        math.nan: None,
    }
    check(from_epoch_seconds, DOUBLE, cases)


def test_invalid_start_dates_are_null(spark):
    date_parts = [
        (2024, 2, 29),
        (2023, 2, 29),
        (2020, 13, 1),
        (0, 1, 1),
        (10_000, 1, 1),
        (2020, None, 1),
        (2020, 1, -1),
    ]
    rows = [
        {"start_year": year, "start_month": month, "start_day": day}
        for year, month, day in date_parts
    ]
    actual = [
        row[0]
        for row in make_df(spark, EVENTS_SCHEMA, rows).select(start_date()).collect()
    ]
    assert actual == [date(2024, 2, 29), *[None] * 6]
