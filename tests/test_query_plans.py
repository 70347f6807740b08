"""Check the physical plan properties that determine how the queries scale."""

import re
from pathlib import Path

import pytest

from perilscope.config import BUDGET_PROFILE, DAMAGE_COL
from perilscope.operators.forecasts import summarise_fetches
from perilscope.operators.imputation import YEAR_COLUMN, count_measure_values
from perilscope.operators.selection import select_events, filter_unmatched_events
from perilscope.plans import cleaning, weather
from perilscope.sources.tables import Tables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, data_dir)


def test_column_pruning_pushdown_and_partial_aggregation_precede_single_shuffle(
    tables, plan
):
    plan_text = plan(
        count_measure_values(
            select_events(tables.events, tables.states, BUDGET_PROFILE),
            [DAMAGE_COL, YEAR_COLUMN],
        )
    )
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "country",
        "disaster_group",
        "disaster_type",
        "location",
        "start_year",
        "total_damage_000_us",
    ]
    assert (
        "EqualTo(country,India)" in plan_text
        and "EqualTo(disaster_group,Natural)" in plan_text
    )
    assert plan_text.count("hashpartitioning") == 1 and "partial_count" in plan_text


def test_state_tagging_avoids_joins_shuffles_and_python_udfs(spark, data_dir, plan):
    assert not re.search(
        "Join|Cartesian|Python|hashpartitioning",
        plan(cleaning.tag_event_states(spark, data_dir)),
    )


def test_filters_do_not_duplicate_expensive_expressions(tables, plan):
    assert (
        plan(filter_unmatched_events(tables.events, tables.states)).count(
            "regexp_extract_all"
        )
        == 1
    )
    filtered_df = summarise_fetches(tables.forecasts).filter(
        "status = 'ok' AND avg_temp > 0"
    )
    assert plan(filtered_df).count("from_json") == plan(
        summarise_fetches(tables.forecasts)
    ).count("from_json")
    assert plan(filtered_df).count("StructField(misfit") == 1


def test_latest_fetch_id_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    assert "PushedFilters: [In(fetch_id" in plan(weather.state_weather(spark, data_dir))


def test_fetch_deduplication_does_not_shuffle_payload(spark, data_dir, plan):
    [shuffle_input] = re.findall(
        r"\) Exchange\nInput .*", plan(weather.forecast_24h(spark, data_dir))
    )
    assert "fetch_id" in shuffle_input and "payload" not in shuffle_input


def test_daily_weather_shuffles_readings_once_and_avoids_collect_aggregates(
    spark, data_dir, plan
):
    plan_text = plan(weather.daily_city_weather(spark, data_dir))
    assert [
        "reading_id" in shuffle_input
        for shuffle_input in re.findall(r"\) Exchange\nInput .*", plan_text)
    ] == [True, False]
    assert "collect_" not in plan_text


def test_few_megabyte_event_log_uses_shuffle_free_large_input_plan(
    spark, data_dir, plan
):
    assert "Exchange" not in plan(
        cleaning.tag_event_states(spark, str(Path(data_dir).with_name("sf0.1")))
    )
