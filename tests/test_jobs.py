import csv
import random
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from perilscope import cli
from perilscope.config import VULNERABILITY_INDEX_COL, Settings
from perilscope.jobs import refresh
from perilscope.jobs.budget import run_budget
from perilscope.jobs.deliveries import IncrementalScores
from perilscope.jobs.historical import (
    build_historical_tables,
    run_historical,
    score_countries,
)
from perilscope.jobs.history import BudgetHistory, TierHistory
from perilscope.jobs.reporting import build_result_tables, run_reports
from perilscope.jobs.revisions import EventLog
from perilscope.operators import reports
from perilscope.operators.history import DAILY_BUDGETS_SCHEMA
from perilscope.plans import budget, cleaning, vulnerability
from perilscope.sources.csv_exports import EXPORT_COLUMNS
from perilscope.sources.databases import CatalogDatabase
from perilscope.sources.schemas import (
    EVENTS_SCHEMA,
    FORECASTS_SCHEMA,
    REVISIONS_SCHEMA,
    STATES_SCHEMA,
    MissingColumnsError,
)
from perilscope.sources.tables import read_events
from perilscope.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    event,
    make_fetch,
    make_df,
    slot,
    run_reference_sql,
    state,
    parse_timestamp,
    write_parquet_rows,
)

SAMPLE_EVENTS = [
    event(1, "Flood", "Assam", 2000, 900, total_deaths="5", total_affected="70"),
    event(2, "Flood", "Assam", 2000, 700),
    event(3, "Storm", "Odisha", 2001, 100, total_deaths="1", total_affected="10"),
    event(4, "Extreme temperature", ' "Rajasthan",\nwest ', 2003),
]
SAMPLE_FETCHES = [
    make_fetch(1, [slot(rain=52)], at="2026-02-01 23:59"),
    make_fetch(2, [slot()], "Jaipur", "2026-02-02"),
    make_fetch(3, None, at="2026-02-05"),
]


@pytest.fixture
def paths(tmp_path):
    events_path = write_parquet_rows(
        tmp_path / "events.parquet", EVENTS_SCHEMA, SAMPLE_EVENTS
    )
    return events_path, write_parquet_rows(
        tmp_path / "fetches.parquet", FORECASTS_SCHEMA, SAMPLE_FETCHES
    )


@pytest.fixture
def database(spark, tmp_path):
    return CatalogDatabase(spark, tmp_path.name, f"{tmp_path}/tables")


def read_single_csv(directory):
    [path] = Path(directory).glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_budget_command_overwrites_csv_and_table(spark, tmp_path, paths, caplog):
    command = [
        "budget",
        "--events",
        paths[0],
        "--forecasts",
        paths[1],
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main([*command, "--run-time", "2026-02-27 20:32"])
    csv_rows = read_single_csv(tmp_path / "out" / "budget_recommendations")
    assert [(row[""], row["state"]) for row in csv_rows] == [
        ("1", "Assam"),
        ("2", "Rajasthan"),
        ("3", "Odisha"),
    ]
    assert {row["last_updated"] for row in csv_rows} == {"2026-02-27 20:32"}
    assert (
        sum(
            int(tier["count"])
            for tier in read_single_csv(tmp_path / "out" / "tier_summary")
        )
        == 3
    )
    assert len(read_single_csv(tmp_path / "out" / "fallback_states")) == 5
    assert "5 states have no usable forecast" in caplog.text

    (tmp_path / "settings.toml").write_text(
        'hazards = ["Storm"]\n[model]\nz_score = 0.0\n'
    )
    cli.main([*command, "--settings", f"{tmp_path}/settings.toml"])
    [table_row] = spark.table("hazard_risk.budget_recommendations").collect()
    assert table_row.recommended_budget == table_row.average_annual_loss
    assert "position" not in table_row
    assert len(read_single_csv(tmp_path / "out" / "budget_recommendations")) == 1


def test_jobs_fail_before_writing_when_column_is_missing(
    spark, tmp_path, paths, database
):
    spark.read.parquet(paths[0]).drop("location").write.parquet(f"{tmp_path}/bad")
    with pytest.raises(MissingColumnsError, match="location"):
        run_budget(
            spark, f"{tmp_path}/bad", None, paths[1], f"{tmp_path}/out", database
        )
    with pytest.raises(MissingColumnsError, match="location"):
        run_historical(spark, f"{tmp_path}/bad", None, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("bad_name", ["a.parquet", "m 1.parquet", "z.parquet"])
def test_missing_column_in_one_file_fails_job_regardless_of_file_order(
    spark, tmp_path, bad_name
):
    for name in ("b.parquet", "y.parquet"):
        write_parquet_rows(tmp_path / "log" / name, EVENTS_SCHEMA, SAMPLE_EVENTS)
    assert read_events(spark, f"{tmp_path}/log").count() == 2 * len(SAMPLE_EVENTS)
    write_parquet_rows(
        tmp_path / "log" / bad_name,
        StructType([field for field in EVENTS_SCHEMA if field.name != "location"]),
        SAMPLE_EVENTS,
    )
    with pytest.raises(
        MissingColumnsError,
        match=f"{bad_name[0]}.*parquet lacks required columns: location",
    ):
        run_historical(spark, f"{tmp_path}/log", None, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_required_column_can_be_partition_column(spark, tmp_path):
    make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS).write.partitionBy(
        "start_year"
    ).parquet(f"{tmp_path}/log")
    assert_same_rows(
        read_events(spark, f"{tmp_path}/log").select(EVENTS_SCHEMA.names),
        make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS),
    )


def test_historical_job_writes_three_consistent_outputs(spark, tmp_path, paths):
    output_dir = tmp_path / "out"
    scores_df = run_historical(spark, paths[0], None, str(output_dir))
    clean_df = spark.read.csv(
        f"{output_dir}/disaster_events_clean", header=True, multiLine=True, escape='"'
    )
    assert_same_rows(
        clean_df.select("location"), [(row["location"],) for row in SAMPLE_EVENTS]
    )
    assert sum(row.total_events for row in scores_df.collect()) == len(SAMPLE_EVENTS)
    for name in ("historical_baseline", "vulnerability_scores"):
        assert [
            float(row[VULNERABILITY_INDEX_COL])
            for row in read_single_csv(output_dir / name)
        ] == [100, 0, 0]
    assert (
        run_historical(
            spark, paths[0], None, str(output_dir), Settings(country="Nepal")
        ).count()
        == 0
    )


def test_score_countries_overwrites_only_selected_country(spark, tmp_path):
    states_df = make_df(
        spark, STATES_SCHEMA, [state("Assam"), state("Koshi", country="Nepal")]
    )
    events = [event(1), event(2, location="Koshi", country="Nepal")]
    score_countries(make_df(spark, EVENTS_SCHEMA, events), states_df, str(tmp_path))
    scores_df = score_countries(
        make_df(spark, EVENTS_SCHEMA, events * 2),
        states_df,
        str(tmp_path),
        Settings(country="Nepal"),
    )
    assert_same_rows(
        scores_df.select("country", "total_events"), [("India", 1), ("Nepal", 2)]
    )


def test_rerun_with_no_events_clears_country_or_date_partition(spark, states, tmp_path):
    special_char_country = "Côte d'Or: 50%"
    empty_df = make_df(spark, EVENTS_SCHEMA, [])
    states_df = make_df(
        spark,
        STATES_SCHEMA,
        [state("Assam"), state("Koshi", country=special_char_country)],
    )
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [event(1), event(2, location="Koshi", country=special_char_country)],
    )
    score_countries(events_df, states_df, f"{tmp_path}/scores")
    scores_df = score_countries(
        empty_df,
        states_df,
        f"{tmp_path}/scores",
        Settings(country=special_char_country),
    )
    assert_same_rows(scores_df.select("country"), [("India",)])

    history = BudgetHistory(spark, f"{tmp_path}/budgets")
    fetches_df = make_df(spark, FORECASTS_SCHEMA, SAMPLE_FETCHES)
    history.backfill(events_df, states, fetches_df)
    history.rebuild(empty_df, states, fetches_df, [date(2026, 2, 2)])
    assert_same_rows(history.read().selectExpr("day(run_date)"), [(1,), (5,)])


def test_views_match_reports_and_reflect_table_updates(
    spark, states, tmp_path, database
):
    tables = build_result_tables(
        make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS),
        states,
        make_df(spark, FORECASTS_SCHEMA, SAMPLE_FETCHES),
    )
    run_reports(tables, database, f"{tmp_path}/reports")
    scores_df = tables["vulnerability_scores"]
    budget_df = tables["budget_recommendations"]
    for view_name, report_df in {
        "state_risk_summary": reports.total_risk_by_state(scores_df),
        "top_state_hazard": reports.top_hazard_per_state(scores_df),
        "state_budget_summary": reports.state_budget_summary(budget_df),
        "high_priority_risks": reports.high_priority_risks(budget_df),
    }.items():
        assert_same_rows(database.read_table(view_name), report_df.drop("position"))

    database.replace_table("vulnerability_scores", scores_df.filter("state = 'Assam'"))
    assert_same_rows(database.read_table("state_risk_summary"), [("Assam", 100.0)])
    inventory_df = run_reports(
        {name: df.filter("false") for name, df in tables.items()},
        database,
        f"{tmp_path}/reports",
    )
    assert_same_rows(inventory_df.select("row_count", "state_count"), [(0, 0)] * 16)


def test_catalog_inventory_counts_match_reference_sql(spark, data_dir):
    statement_by_object = {
        "disaster_events_clean": "clean_events",
        "budget_recommendations": "unstamped_budget",
        "state_risk_summary": "total_risk_by_state",
        "top_state_hazard": "top_hazard_per_state",
        "high_priority_risks": "unstamped_high_priority_risks",
    }
    inventory = budget.risk_report_catalog(spark, data_dir).collect()
    assert (
        sorted(row.object_kind for row in inventory)
        == ["report"] * 8 + ["table"] * 4 + ["view"] * 4
    )
    for _, name, *counts in inventory:
        expected = run_reference_sql(
            data_dir, statement_by_object.get(name, name)
        ).aggregate("count(*), count(DISTINCT state)")
        assert [tuple(counts)] == expected.fetchall()


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, tmp_path, paths, database, monkeypatch
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    header = ",".join(EXPORT_COLUMNS)
    lines = [
        header,
        "India,Natural,Flood,Assam,2000,5,6,7",
        "India,Natural,STORM,Odisha,2001,9",
        '"cut',
    ]
    (exports_dir / "a.csv").write_text("\n".join(lines))

    def run_refresh(run_id):
        return refresh.run_full_refresh(
            spark, str(exports_dir), None, paths[1], f"{tmp_path}/out", database, run_id
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "budget_of_selected", raise_interrupted)
        run_refresh("monday")
    assert not spark.catalog.databaseExists(database.name)

    overview_df = run_refresh("monday").select(
        "state", "top_hazards", "high_priority_pairs"
    )
    assert_same_rows(overview_df, [("Assam", "Flood", 0), ("Odisha", None, 1)])
    outputs = [
        VersionedTable(spark, str(path)) for path in (tmp_path / "out").iterdir()
    ]
    assert [len(output.versions()) for output in outputs] == [1] * 6
    assert (
        VersionedTable(spark, f"{tmp_path}/out/rejected_lines").read().first().status
        == "bad_record"
    )

    (exports_dir / "b.csv").write_text(
        f"{header}\nIndia,Natural,Flood,Rajasthan,2000,5,6,7"
    )
    assert run_refresh("tuesday").count() == 3


def test_full_refresh_matches_reference_sql_on_parsed_exports(spark, data_dir):
    parsed_df = cleaning.scan_raw_events(spark, data_dir).filter("status = 'ok'")
    events_df = parsed_df.withColumnsRenamed(
        {"line_id": "event_id", "total_damage_usd": "total_damage_000_us"}
    ).to(EVENTS_SCHEMA)
    expected = run_reference_sql(
        data_dir, "state_overview", disaster_events=events_df.toArrow()
    )
    assert_same_rows(budget.full_refresh_from_csv(spark, data_dir), expected.fetchall())


def test_revision_merge_is_idempotent_and_order_independent(spark, tmp_path):
    def make_revision(revision_id, event_id, day, change_kind="upsert"):
        change = {
            "revision_id": revision_id,
            "change_kind": change_kind,
            "revised_at": parse_timestamp(f"2026-02-0{day}"),
        }
        return event(event_id, damage=revision_id) | change

    event_log = EventLog(spark, str(tmp_path))
    event_log.load(
        make_df(
            spark,
            EVENTS_SCHEMA,
            [event(1), event(1), event(2), event(3), event(3), event(4)],
        )
    )
    newer = [make_revision(10, 1, 5), make_revision(11, 2, 5, "delete")]
    newer += [make_revision(12, 9, 1, "delete"), make_revision(13, 4, 3, "delete")]
    older = [
        make_revision(20, 1, 4),
        make_revision(21, 2, 4),
        make_revision(22, 5, 1),
        make_revision(23, 4, 3),
        make_revision(23, 4, 3),
    ]
    expected = [
        (1, "10", 10),
        (3, None, None),
        (3, None, None),
        (4, "23", 23),
        (5, "22", 22),
    ]
    for batch in (newer, older, newer):
        event_log.merge(make_df(spark, REVISIONS_SCHEMA, batch))
    with pytest.raises(Exception, match="stopped"):
        event_log.merge(
            make_df(spark, REVISIONS_SCHEMA, newer).filter(
                "assert_true(event_id < 0, 'stopped') IS NULL"
            )
        )
    assert_same_rows(
        event_log.read().select("event_id", "total_damage_000_us", "revision_id"),
        expected,
    )


def test_deliveries_are_applied_exactly_once_across_restart(
    spark, states, tmp_path, monkeypatch
):
    first_df = make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS[1:])
    second_df = make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS[:1])
    job = IncrementalScores(spark, str(tmp_path), states)
    job.apply("first", first_df)
    monkeypatch.setattr(job.scores, "upsert", lambda *_: None)
    job.apply("second", second_df)

    restarted_job = IncrementalScores(spark, str(tmp_path), states)
    restarted_job.apply("first", first_df)
    restarted_job.apply("second", second_df)
    assert restarted_job.tally.superseded() == []
    assert_same_rows(
        restarted_job.scores.read(),
        build_historical_tables(first_df.union(second_df), states).vulnerability_scores,
    )


def test_incremental_scores_match_full_recompute_after_each_delivery(spark, data_dir):
    events = duckdb.read_parquet(f"{data_dir}/disaster_events.parquet")
    expected = []
    for delivery_number, cutoff_year in enumerate([2016, 2024, 10**6], start=1):
        delivered_events = events.filter(
            f"coalesce(year(entered_at), 0) < {cutoff_year}"
        ).to_arrow_table()
        scores = run_reference_sql(
            data_dir, "vulnerability_scores", disaster_events=delivered_events
        )
        expected += [(delivery_number, *row) for row in scores.fetchall()]
    assert_same_rows(
        vulnerability.incremental_baseline_refresh(spark, data_dir), expected
    )


def test_backfill_adds_missing_dates_and_rebuild_overwrites_given_dates(
    spark, states, tmp_path
):
    floods_df = make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS[:2])
    fetches_df = make_df(spark, FORECASTS_SCHEMA, SAMPLE_FETCHES)
    history = BudgetHistory(spark, str(tmp_path))
    history.rebuild(
        make_df(spark, EVENTS_SCHEMA, SAMPLE_EVENTS[2:3]),
        states,
        fetches_df,
        [date(2026, 2, 2)],
    )
    history.backfill(floods_df, states, fetches_df)
    assert_same_rows(
        history.read().selectExpr("day(run_date)", "state"),
        [(1, "Assam"), (2, "Odisha"), (5, "Assam")],
    )
    history.rebuild(floods_df, states, fetches_df, [date(2026, 2, 2)])
    assert_same_rows(
        history.read().selectExpr("day(run_date)", "weather_severity"),
        [(1, 1.0), (2, 1.0), (5, 0.0)],
    )


def test_tier_history_is_independent_of_merge_batching(spark, tmp_path):
    rng = random.Random(2)
    daily_budgets = [
        {
            "run_date": date(2026, 2, day),
            "state": name,
            "disaster_type": "Flood",
            "risk_tier": rng.choice(["Low", "Low", "High", None]),
            "recommended_budget": rng.choice([None, rng.random()]),
        }
        for name in "ABCDEFGHIJKL"
        for day in (1, 2, 3, 5, 8, 9, 10)
    ]
    budgets_df = make_df(spark, DAILY_BUDGETS_SCHEMA, daily_budgets)
    bulk_history = TierHistory(spark, f"{tmp_path}/once")
    incremental_history = TierHistory(spark, f"{tmp_path}/steps")
    bulk_history.merge(budgets_df.filter("day(run_date) != 3"))
    bulk_history.merge(budgets_df)
    for start_day, end_day in [(1, 2), (2, 5), (3, 3), (8, 10)]:
        incremental_history.merge(
            budgets_df.filter(f"day(run_date) BETWEEN {start_day} AND {end_day}")
        )
    assert_same_rows(incremental_history.read(), bulk_history.read())
    assert incremental_history.read().filter("valid_to IS NULL").count() == 12


def test_late_arriving_day_splits_tier_period_and_removing_it_restores_period(
    spark, tmp_path
):
    def make_daily_budgets(*day_tiers):
        pair_key = {"state": "Assam", "disaster_type": "Flood"}
        rows = [
            {
                "run_date": date(2026, 2, day),
                "risk_tier": tier,
                "recommended_budget": day,
            }
            for day, tier in day_tiers
        ]
        return make_df(spark, DAILY_BUDGETS_SCHEMA, [pair_key | row for row in rows])

    def read_periods():
        columns = (
            "day(valid_from)",
            "day(valid_to)",
            "risk_tier",
            "previous_tier",
            "run_count",
            "peak_budget",
        )
        return TierHistory(spark, str(tmp_path)).read().selectExpr(*columns)

    TierHistory(spark, str(tmp_path)).merge(make_daily_budgets((1, "Low"), (3, "Low")))
    TierHistory(spark, str(tmp_path)).merge(make_daily_budgets((2, "High")))
    split_periods = [
        (1, 2, "Low", None, 1, 1.0),
        (2, 3, "High", "Low", 1, 2.0),
        (3, None, "Low", "High", 1, 3.0),
    ]
    assert_same_rows(read_periods(), split_periods)
    TierHistory(spark, str(tmp_path)).merge(
        make_daily_budgets((1, "Low"), (3, "Low")), complete=True
    )
    assert_same_rows(read_periods(), [(1, None, "Low", None, 2, 3.0)])
