import json
import math

import pytest

from perilscope.operators import forecasts
from perilscope.operators.weather import ANOMALIES, state_weather
from perilscope.sources.schemas import FORECASTS_SCHEMA, STATES_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_fetch,
    make_df,
    session_settings,
    slot,
    state,
    parse_timestamp,
)

VALID_PAYLOAD = json.dumps({"list": [slot()]})

# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "<html>Back soon</html>",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + " x",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + "," + VALID_PAYLOAD,
    VALID_PAYLOAD + "]",
    f"[{VALID_PAYLOAD}]",
    json.dumps(VALID_PAYLOAD),
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("20", "NaN"),
    VALID_PAYLOAD.replace("list", "LIST"),
    "[" * 5000,
    json.dumps({"list": slot()}),
    json.dumps({"list": json.dumps([slot()])}),
    [],
    [None],
    [json.dumps(slot())],
    json.dumps({"list": [json.dumps(slot())]}).replace('\\"', "\\u0022"),
    [7],
    [slot(), slot(temp=None)],
    [slot(temp="20")],
    [slot(wind=True)],
    [slot(wind=[3])],
    [slot(rain="1.5")],
    [slot(rain="null")],
    [slot(rain={})],
    [{"main": 20, "wind": {"speed": 3}}],
]


def summarise_payloads(spark, payloads):
    fetches_df = make_df(
        spark,
        FORECASTS_SCHEMA,
        [make_fetch(fetch_id, payload) for fetch_id, payload in enumerate(payloads)],
    )
    return [
        row[3:]
        for row in forecasts.summarise_fetches(fetches_df).orderBy("fetch_id").collect()
    ]


def test_flags_malformed_payloads_without_failing(spark):
    assert summarise_payloads(spark, MALFORMED_PAYLOADS) == [
        ("bad_payload", None, None, None, None)
    ] * len(MALFORMED_PAYLOADS)


def test_summarises_first_eight_entries_with_decimal_arithmetic(spark):
    cases = [
        (
            [slot(10, 1, 0.5), slot(11, 2), slot(13, 2) | {"rain": None}],
            (3, 11.33, 0.5, 1.67),
        ),
        ([slot(rain=1)] * 8 + [slot(temp="hot"), 5, None], (8, 20, 8, 3)),
        ([slot(2.67, 2.66, 0.005), slot(2.68, 2.67, 0.01)], (2, 2.68, 0.02, 2.66)),
        ([slot(-0.125, 1e-7) | {"rain": {"3h": None}}], (1, -0.12, 0, 0)),
        ([slot(1e30, 10**25) | {"rain": {}}], (1, 1e30, 0, 1e25)),
        (
            '\n{"z": {"list": []}, "list": [{"wind": {"speed": 1E1}, "main": {"temp": 2}}]} ',
            (1, 2, 0, 10),
        ),
    ]
    assert summarise_payloads(spark, [payload for payload, _ in cases]) == [
        ("ok", *summary) for _, summary in cases
    ]


def test_ignores_duplicate_unused_key_and_invalid_trailing_entry_regardless_of_session_config(
    spark,
):
    payload = json.dumps({"cod": 'a "b" \\', "list": [slot(rain=1)] * 8 + [5]}).replace(
        "{", '{"cod": 1, ', 1
    )
    for allow_duplicate_keys in (False, True):
        with session_settings(
            spark, {"spark.sql.variant.allowDuplicateKeys": allow_duplicate_keys}
        ):
            assert summarise_payloads(spark, [payload]) == [("ok", 8, 20, 8, 3)]


def test_explode_slots_returns_each_entry_of_valid_fetches_once(spark):
    entries = [slot(dt=3600, rain=2.5)] * 8 + [
        slot(temp="hot", rain="wet", dt="noon"),
        5,
    ]
    rows = [
        make_fetch(1, entries),
        make_fetch(1, entries),
        make_fetch(2, entries, status=404),
        make_fetch(3, entries, status=None),
    ]
    slots_df = forecasts.explode_slots(make_df(spark, FORECASTS_SCHEMA, rows)).drop(
        "city", "fetched_at"
    )
    expected = [
        (1, slot_index, parse_timestamp("1970-01-01 01:00"), 20.0, 2.5, 3.0)
        for slot_index in range(8)
    ]
    assert_same_rows(
        slots_df,
        [*expected, (1, 8, None, None, 0.0, 3.0), (1, 9, None, None, 0.0, None)],
    )


@pytest.mark.parametrize("listed_fetches", [0, 100], ids=["joined", "filtered"])
def test_state_weather_uses_only_latest_fetch(
    spark, states, monkeypatch, listed_fetches
):
    monkeypatch.setattr(forecasts, "MAX_LISTED_FETCHES", listed_fetches)
    rows = [
        make_fetch(1, [slot(40)], "Guwahati"),
        make_fetch(2, [slot(40)], "Guwahati", "2026-02-02", status=500),
        make_fetch(3, [slot(10)], "Jaipur", "2026-02-03"),
        make_fetch(4, [slot(26, 99)], "Jaipur", "2026-02-03"),
        make_fetch(4, [slot(26, 99)], "Jaipur", "2026-02-03"),
        make_fetch(5, [slot(10)], "Jaipur"),
        make_fetch(6, [slot(10)], "MUMBAI"),
    ]
    weather_by_state = collect_by_key(
        state_weather(states, make_df(spark, FORECASTS_SCHEMA, rows)).drop(
            "fetched_at"
        ),
        "state",
    )
    assert weather_by_state["Assam"][1:] == pytest.approx(
        (2, True, 28, 0, 5, 0, 2 / 3, 0.3125)
    )
    assert weather_by_state["Rajasthan"][1:] == (4, False, 26, 0, 99, 0, 0.5, 1)
    assert weather_by_state["Maharashtra"][1:3] == (None, True)


def test_invalid_normals_produce_null_anomalies(spark):
    state_rows = [
        state("A", rain_range=0.0, temp_range=-1.0, wind_range=math.nan),
        state("B", normal_rain=math.nan, temp_range=math.inf, normal_wind=-math.inf),
    ]
    weather_df = state_weather(
        make_df(spark, STATES_SCHEMA, state_rows), make_df(spark, FORECASTS_SCHEMA, [])
    )
    assert_same_rows(weather_df.select(*ANOMALIES), [(None, None, None)] * 2)
