"""Test that every query handles empty input tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from perilscope.plans import all_queries

EMPTY_INPUT_ROW_COUNTS = {
    "profile_schema": 14,
    "profile_numeric": 7,
    "profile_text": 8,
    "approx_event_profile": 14,
    "null_counts_by_stage": 43,
    "budget_sensitivity": 27,
    "risk_report_catalog": 16,
    "state_weather": 240,
    "stream_state_weather": 240,
}


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for name in (
        "disaster_events",
        "event_csv_lines",
        "event_revisions",
        "forecast_payloads",
        "weather_readings",
    ):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_dir / f"{name}.parquet",
        )
    for name in ("listed_states", "place_names"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="module")
def results(spark, empty_dir, run_ahead):
    return run_ahead(lambda name: all_queries()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_input(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
