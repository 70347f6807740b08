"""Test that each CLI command runs its job with the given arguments."""

import pytest

from perilscope import cli
from perilscope.config import Settings

EVENTS_ARG = "--events {data}/disaster_events.parquet"
STATES_ARG = "--states {data}/listed_states.parquet"
FORECASTS_ARG = "--forecasts {data}/forecast_payloads.parquet"
ARGS_BY_COMMAND = {
    "historical": f"{EVENTS_ARG} {STATES_ARG}",
    "budget": f"{EVENTS_ARG} {STATES_ARG} {FORECASTS_ARG} --jdbc {{folder}}/database.json",
    "reports": f"{EVENTS_ARG} {STATES_ARG} {FORECASTS_ARG} --database command_reports",
    "refresh": f"--exports {{data}}/event_csv_lines.parquet {STATES_ARG} {FORECASTS_ARG} --database command_refresh --run-id a",
    "countries": f"{EVENTS_ARG} {STATES_ARG} --country India",
    "validate": EVENTS_ARG,
    "deliver": f"{EVENTS_ARG} {STATES_ARG} --run-id first",
    "merge": f"{EVENTS_ARG} --revisions {{data}}/event_revisions.parquet",
    "backfill": f"{EVENTS_ARG} {STATES_ARG} {FORECASTS_ARG} --run-dates 2026-02-03 2026-02-09",
    "stream": f"rates {STATES_ARG} --source {{data}}/disaster_events.parquet",
    "query": "profile_schema --data {data}",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory, run_ahead):
    work_dir = tmp_path_factory.mktemp("commands")
    (work_dir / "database.json").write_text(
        '{"url": "jdbc:derby:memory:commands;create=true"}'
    )

    def run_command(name):
        argv = [
            arg.format(data=data_dir, folder=work_dir)
            for arg in ARGS_BY_COMMAND[name].split()
        ]
        args = cli.parse_arguments([name, *argv, "--output", str(work_dir / name)])
        return args.command(cli.Run(spark, args)).count(), list(
            (work_dir / name).iterdir()
        )

    return run_ahead(run_command)


@pytest.mark.parametrize("name", [command.__name__ for command in cli.COMMANDS])
def test_command_writes_output_and_returns_rows(results, name):
    row_count, output_paths = results[name].result()
    assert row_count > 0 and output_paths


def test_budget_stream_requires_event_log():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["stream", "budget", "--source", "in", "--output", "out"])


def test_rejects_unknown_setting():
    with pytest.raises(TypeError, match="zscore"):
        Settings.from_dict({"model": {"zscore": 2}})
