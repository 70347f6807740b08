"""Tests for streaming jobs, with out-of-order input split across files, restarts and batch replays."""

import math
from collections import defaultdict
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from perilscope.operators.matching import MAX_INLINE_NAMES
from perilscope.sources.schemas import EVENTS_SCHEMA, READINGS_SCHEMA, STATES_SCHEMA
from perilscope.sources.tables import Tables
from perilscope.streaming.events import EventIntake, OccurrenceRates, RevisionStatus
from perilscope.streaming.forecasts import (
    BudgetRefresh,
    FeedHealth,
    StateWeather,
    WeatherAlerts,
)
from perilscope.streaming.readings import HeavyRainfall
from tests.support import (
    assert_same_rows,
    event,
    make_fetch,
    make_df,
    count_shuffled_records,
    slot,
    run_reference_sql,
    state,
    parse_timestamp,
    write_parquet_rows,
)

# Reference SQL query for the job's final result -> (job class, static input tables, source table).
STREAMING_JOBS = {
    "stream_event_intake": (EventIntake, ["states"], "disaster_events"),
    "stream_occurrence_rates": (OccurrenceRates, ["states"], "disaster_events"),
    "stream_event_revisions": (RevisionStatus, [], "event_revisions"),
    "state_weather": (StateWeather, ["states"], "forecast_payloads"),
    "unstamped_budget": (BudgetRefresh, ["states", "events"], "forecast_payloads"),
    "stream_feed_health": (FeedHealth, [], "forecast_payloads"),
    "stream_weather_alerts": (WeatherAlerts, ["states"], "forecast_payloads"),
    "stream_rolling_rainfall": (HeavyRainfall, [], "weather_readings"),
}


def inject_failure_before_commit(job):
    """Make a job fail before Spark commits its first micro-batch, so that a restart replays the batch."""
    original_publish = job.publish

    def publish_and_fail(batch, label):
        original_publish(batch, label)
        raise InterruptedError

    job.publish = publish_and_fail
    return job


def run_with_a_stop(spark, data_dir, folder, name):
    job_class, input_names, source_name = STREAMING_JOBS[name]
    tables = Tables(spark, data_dir)
    source_dir = folder / f"{name}-source"
    source_table = pq.read_table(tables.path(source_name))
    source_dir.mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(source_table)), 2)
    ):
        pq.write_table(source_table.take(row_indices), source_dir / f"{i}.parquet")

    def create_job():
        return job_class(
            spark,
            f"{folder}/{name}",
            *(getattr(tables, table_name) for table_name in input_names),
        )

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_before_commit(create_job()).catch_up(
            str(source_dir), files_per_batch=1
        )
    return create_job().catch_up(str(source_dir), files_per_batch=1)


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory, run_ahead):
    return run_ahead(
        partial(run_with_a_stop, spark, data_dir, tmp_path_factory.mktemp("streams"))
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_order_batching_and_replays(results, data_dir, name):
    result_df = results[name].result().drop("last_updated")
    assert_same_rows(
        result_df,
        run_reference_sql(data_dir, name).select(*result_df.columns).fetchall(),
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new source file and runs a job on all available input."""
    source_dir = tmp_path / "source"

    def write_and_process(job, rows):
        write_parquet_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            job.source_schema,
            rows,
        )
        return job.catch_up(str(source_dir))

    return write_and_process


def test_ingestion_drops_only_exact_duplicates(spark, states, tmp_path, deliver):
    job = EventIntake(spark, f"{tmp_path}/job", states)
    original = event(
        1, entered_at=parse_timestamp("2020-01-01 00:00:00.000001"), magnitude=0.0
    )
    deliver(job, [original, original, event(2, "Drought")])
    variants = [
        original | {"entered_at": parse_timestamp("2020-01-01 00:00:00.000002")},
        original | {"disaster_subtype": ""},
    ]
    deliver(job, [original | {"magnitude": -0.0}, event(2, "Drought"), *variants])
    assert_same_rows(
        job.accepted.read().select("event_id", "state"), [(1, "Assam")] * 3
    )
    assert_same_rows(
        job.rejected.read().select("event_id", "outcome"), [(2, "other_hazard")]
    )


def test_event_streams_handle_state_list_above_inline_limit(spark, tmp_path, deliver):
    states_df = make_df(
        spark,
        STATES_SCHEMA,
        [state(f"{i:05d} Land", i) for i in range(MAX_INLINE_NAMES + 1)],
    )
    locations = ["upper 10000 LAND", "10000 Land", "00007 Land, 00003 Land", "nowhere"]
    event_rows = [
        event(i, location=location, year=2000 + 3 * i)
        for i, location in enumerate(locations)
    ]
    routed_df = deliver(
        EventIntake(spark, f"{tmp_path}/intake", states_df), event_rows
    ).select("outcome", "state")
    assert_same_rows(
        routed_df,
        [*[("kept", "10000 Land")] * 2, ("several_states", None), ("no_state", None)],
    )
    rates_df = deliver(OccurrenceRates(spark, f"{tmp_path}/rates", states_df), [])
    assert_same_rows(
        rates_df.drop("poisson_prob"), [("10000 Land", "flood", 2, 2000, 2003, 0.5)]
    )


def test_batch_writes_only_changed_episodes(spark, states, tmp_path, deliver):
    job = WeatherAlerts(spark, f"{tmp_path}/job", states)
    rainy_slots = [slot(rain=27)]
    deliver(
        job,
        [
            make_fetch(day, rainy_slots, at=f"2026-02-0{day} 12:00")
            for day in range(1, 10)
        ],
    )
    episodes_df = deliver(
        job,
        [
            make_fetch(20, rainy_slots, at="2026-02-02 11:00"),
            make_fetch(21, rainy_slots, at="2026-02-08 13:00"),
        ],
    )
    assert sorted(row.alert_count for row in episodes_df.collect()) == [1] * 7 + [2] * 2
    written_df = spark.read.parquet(job.episodes.versions()[-1].path).select(
        "first_alert_at", "_deleted"
    )
    expected_changes = [
        ("2026-02-02 11:00", False),
        ("2026-02-02 12:00", True),
        ("2026-02-08 12:00", False),
    ]
    assert_same_rows(
        written_df,
        [(parse_timestamp(start), deleted) for start, deleted in expected_changes],
    )


def test_payload_is_excluded_from_python_workers_and_state_store(
    spark, states, tmp_path
):
    for job in FeedHealth(spark, str(tmp_path)), WeatherAlerts(
        spark, str(tmp_path), states
    ):
        stream_df = job.transform(
            spark.readStream.schema(job.source_schema).parquet(str(tmp_path))
        )
        plan_nodes = stream_df._jdf.queryExecution().analyzed().toString().splitlines()
        [arrow_node] = [node for node in plan_nodes if "MapInArrow" in node]
        assert "fetch_id" in arrow_node and "payload" not in arrow_node


def test_late_alert_merges_two_episodes(spark, states, tmp_path, deliver):
    job = WeatherAlerts(spark, f"{tmp_path}/job", states)
    rainy_slots = [slot(rain=27)]
    assert (
        deliver(
            job,
            [
                make_fetch(1, rainy_slots, at="2026-02-01 03:00"),
                make_fetch(2, rainy_slots, at="2026-02-02 03:00"),
            ],
        ).count()
        == 2
    )
    late_fetches = [
        make_fetch(3, rainy_slots, at="2026-02-01 15:00"),
        make_fetch(4, rainy_slots, at="2026-02-02 15:00:01"),
    ]
    expected = [
        (parse_timestamp("2026-02-01 03:00"), 3, 0.5),
        (parse_timestamp("2026-02-02 15:00:01"), 1, 0.5),
    ]
    assert_same_rows(
        deliver(job, late_fetches).select(
            "first_alert_at", "alert_count", "peak_severity"
        ),
        expected,
    )


def test_correction_removes_windows_from_heavy_rain_table(spark, tmp_path, deliver):
    def make_reading(reading_id, observed_at, rain):
        return {
            "reading_id": reading_id,
            "station_id": 1,
            "observed_at": parse_timestamp(observed_at),
            "rain_3h": rain,
        }

    job = HeavyRainfall(spark, f"{tmp_path}/job")
    initial_readings = [
        make_reading(1, "2026-02-02 00:00", 39.995),
        make_reading(2, "2026-02-02 03:00", float("inf")),
    ]
    assert deliver(job, initial_readings).count() == 4
    remaining_df = deliver(job, [make_reading(3, "2026-02-02 06:00", -1.0)])
    assert_same_rows(remaining_df, [(1, parse_timestamp("2026-02-01 06:00"), 1, 40.0)])


def readings(rows):
    return [
        dict(
            zip(
                ("reading_id", "station_id", "observed_at", "rain_3h"), row, strict=True
            )
        )
        for row in rows
    ]


def reference_heavy_rain(rows, threshold):
    """Compute the expected heavy-rain table, adding each ID's first finite reading to its four sliding windows."""
    first_by_id, windows = {}, defaultdict(list)
    for reading_id, station_id, observed_at, rain in rows:
        if rain is not None and math.isfinite(rain):
            first_by_id.setdefault(reading_id, (station_id, observed_at, rain))
    for station_id, observed_at, rain in first_by_id.values():
        if observed_at is not None:
            latest_start = observed_at.replace(
                hour=observed_at.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            for hours in 0, 6, 12, 18:
                windows[station_id, latest_start - timedelta(hours=hours)].append(rain)
    return [
        (*key, len(rain_values), sum(rain_values))
        for key, rain_values in windows.items()
        if sum(rain_values) >= threshold
    ]


@pytest.mark.parametrize("threshold", [40.0, 0.0])
def test_heavy_rain_matches_brute_force_on_edge_cases_and_late_data(
    spark, tmp_path, deliver, threshold
):
    # Synthetic readings around the Unix epoch and both DST transitions of the session time zone.
    rng = np.random.default_rng(2)
    start_dates = ["1969-12-26", "2026-03-03", "2026-10-27"]
    noon = parse_timestamp("2026-06-01 12:00")
    timestamps = [
        parse_timestamp(start) + timedelta(hours=3 * step)
        for start in start_dates
        for step in range(90)
    ]
    rain_values = [0.0, 0.25, 7.5, 19.75, 41.0, None, math.nan, math.inf]
    rows = [
        (
            i,
            [1, 2, None][i % 3],
            rng.choice(timestamps) - timedelta(microseconds=i % 2),
            rng.choice(rain_values),
        )
        for i in range(900)
    ]
    initial_rows = [
        *rows[:600],
        *rows[:50],
        (None, 3, noon, 45.0),
        (-1, 4, None, 45.0),
        (-2, 5, noon, 45.0),
    ]
    corrections = [
        (1000 + i, 1, observed_at, -30.0)
        for i, observed_at in enumerate(timestamps[::41])
    ]
    late_rows = [
        *rows[550:],
        *corrections,
        (None, 3, noon, 45.0),
        (-1, 4, noon, 45.0),
        (-3, 5, noon, -1e20),
    ]
    job = HeavyRainfall(spark, f"{tmp_path}/job", threshold)
    assert deliver(job, []).isEmpty()
    assert_same_rows(
        deliver(job, readings(initial_rows)),
        reference_heavy_rain(initial_rows, threshold),
    )
    assert_same_rows(
        deliver(job, readings(late_rows)),
        reference_heavy_rain(initial_rows + late_rows, threshold),
    )


@pytest.mark.parametrize("hours_apart, most_sums", [(30, 2400), (3, 2400), (0, 32)])
def test_readings_are_not_shuffled_once_per_window(
    spark, tmp_path, hours_apart, most_sums
):
    rows = [
        (i, 1, parse_timestamp("2020-01-01") + timedelta(hours=hours_apart * i), 40.0)
        for i in range(2000)
    ]
    write_parquet_rows(
        tmp_path / "source" / "0.parquet", READINGS_SCHEMA, readings(rows)
    )
    job = HeavyRainfall(spark, f"{tmp_path}/job")
    query = job.start(f"{tmp_path}/source")
    query.awaitTermination()
    shuffled_count = count_shuffled_records(
        query._jsq.streamingQuery().lastExecution().executedPlan()
    )
    assert len(rows) < shuffled_count <= len(rows) + most_sums
    assert_same_rows(job.result(), reference_heavy_rain(rows, 40.0))


def test_invalid_fetches_are_quarantined_once(spark, states, tmp_path, deliver):
    job = StateWeather(spark, f"{tmp_path}/job", states)
    failed_fetch = make_fetch(2, [slot()], at="2026-02-02", status=503)
    deliver(job, [failed_fetch, make_fetch(3, "{", "Elsewhere")])
    weather_df = deliver(job, [make_fetch(1, [slot()]), failed_fetch])
    assert_same_rows(
        weather_df.filter("state = 'Assam'").select("fetch_id", "is_fallback"),
        [(2, True)],
    )
    assert_same_rows(
        job.quarantine.read().select("fetch_id", "status"),
        [(2, "http_error"), (3, "bad_payload")],
    )


def test_budget_refreshes_after_restart_without_events_table(
    spark, states, tmp_path, deliver
):
    deliver(
        BudgetRefresh(
            spark,
            f"{tmp_path}/job",
            states,
            make_df(spark, EVENTS_SCHEMA, [event(1, damage=5)]),
        ),
        [],
    )
    restarted_job = BudgetRefresh(spark, f"{tmp_path}/job", states, events=None)
    assert (
        deliver(restarted_job, [make_fetch(1, [slot(rain=27)])])
        .first()
        .weather_severity
        == 0.5
    )


@pytest.mark.parametrize(
    "job_name, column",
    [
        ("stream_event_intake", "location"),
        ("stream_occurrence_rates", "start_year"),
        ("stream_event_revisions", "revised_at"),
        ("stream_feed_health", "fetch_id"),
        ("stream_rolling_rainfall", "rain_3h"),
    ],
)
def test_job_fails_on_file_missing_required_column(
    spark, data_dir, tmp_path, job_name, column
):
    job_class, input_names, source_name = STREAMING_JOBS[job_name]
    tables = Tables(spark, data_dir)
    source_dir = tmp_path / "source"
    source_table = pq.read_table(tables.path(source_name))[:200]
    source_dir.mkdir()
    pq.write_table(source_table, source_dir / "sound.parquet")
    pq.write_table(source_table.drop_columns(column), source_dir / "unsound.parquet")
    job = job_class(
        spark,
        str(tmp_path / "job"),
        *(getattr(tables, table_name) for table_name in input_names),
    )
    with pytest.raises(
        StreamingQueryException,
        match=f"unsound.parquet lacks the required column {column}",
    ):
        job.catch_up(str(source_dir))
    assert job.result().isEmpty()


def test_job_resumes_after_file_is_fixed_and_allows_missing_optional_column(
    spark, states, tmp_path
):
    write_parquet_rows(
        tmp_path / "events.parquet", EVENTS_SCHEMA, [event(1), event(2, year=None)]
    )
    events_table = pq.read_table(tmp_path / "events.parquet")
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    job = EventIntake(spark, str(tmp_path / "job"), states)
    pq.write_table(events_table.drop_columns("location"), source_dir / "0.parquet")
    with pytest.raises(
        StreamingQueryException, match="lacks the required column location"
    ):
        job.catch_up(str(source_dir))
    pq.write_table(events_table.drop_columns("magnitude"), source_dir / "0.parquet")
    assert_same_rows(
        job.catch_up(str(source_dir)).select("event_id", "state"),
        [(1, "Assam"), (2, "Assam")],
    )
