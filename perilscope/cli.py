"""Run the jobs from the command line. A job that fails ends the process with a non-zero status."""

import argparse
import json
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import Settings
from perilscope.jobs.budget import run_budget
from perilscope.jobs.deliveries import IncrementalScores
from perilscope.jobs.historical import run_historical, score_countries
from perilscope.jobs.history import BudgetHistory, TierHistory
from perilscope.jobs.intake import validate_event_log
from perilscope.jobs.refresh import run_full_refresh
from perilscope.jobs.reporting import (
    build_result_tables,
    write_reports,
    load_results,
    read_published_tables,
    union_reports,
)
from perilscope.jobs.revisions import EventLog
from perilscope.plans import all_queries
from perilscope.runtime import build_session
from perilscope.sources.databases import CatalogDatabase, Database, JdbcDatabase
from perilscope.sources.schemas import FORECASTS_SCHEMA, REVISIONS_SCHEMA
from perilscope.sources.states import read_states
from perilscope.sources.tables import read_events, read_table
from perilscope.streaming.events import EventIntake, OccurrenceRates, RevisionStatus
from perilscope.streaming.forecasts import (
    BudgetRefresh,
    FeedHealth,
    StateWeather,
    WeatherAlerts,
)
from perilscope.streaming.readings import HeavyRainfall

CLI_OPTIONS = {
    "events": {
        "required": True,
        "help": "the event log: Parquet, or CSV if the path ends in .csv",
    },
    "exports": {
        "required": True,
        "help": "a folder of CSV exports, or their landed lines as .parquet",
    },
    "forecasts": {"required": True, "help": "landed forecast responses as Parquet"},
    "revisions": {"required": True, "help": "a batch of revisions as Parquet"},
    "states": {
        "help": "the listed states as Parquet (default: six built-in Indian states)"
    },
    "database": {
        "default": "hazard_risk",
        "help": "a database of Spark's catalog (default: %(default)s)",
    },
    "jdbc": {
        "type": Path,
        "help": "a JSON file with the url and properties of a JDBC database to use instead",
    },
    "settings": {
        "type": Path,
        "help": "a TOML file with other cleaning and model settings",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp on the budget (default: now, in UTC)",
    },
    "run-id": {
        "required": True,
        "help": "a name for this run; give it again to resume the run",
    },
    "run-dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days to rebuild (default: all missing ones)",
    },
    "country": {"help": "replace only this country's scores"},
    "withhold-position": {
        "type": int,
        "help": "publish the scores without the pair at this place of the ranking",
    },
    "withhold": {
        "nargs": 2,
        "action": "append",
        "metavar": ("STATE", "HAZARD"),
        "help": "or without this pair",
    },
}

STREAM_FACTORIES = {
    "intake": lambda run: EventIntake(
        run.spark, run.args.output, run.states, run.settings.budget_profile
    ),
    "rates": lambda run: OccurrenceRates(
        run.spark, run.args.output, run.states, run.settings.budget_profile
    ),
    "revisions": lambda run: RevisionStatus(run.spark, run.args.output),
    "weather": lambda run: StateWeather(
        run.spark, run.args.output, run.states, run.settings.fallback
    ),
    "budget": lambda run: BudgetRefresh(
        run.spark, run.args.output, run.states, run.events, run.settings
    ),
    "health": lambda run: FeedHealth(run.spark, run.args.output),
    "alerts": lambda run: WeatherAlerts(run.spark, run.args.output, run.states),
    "rainfall": lambda run: HeavyRainfall(run.spark, run.args.output),
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed CLI arguments, with accessors for the configured inputs."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def events(self) -> DataFrame:
        return read_events(self.spark, self.args.events)

    @property
    def states(self) -> DataFrame:
        return read_states(self.spark, self.args.states)

    @property
    def forecasts(self) -> DataFrame:
        return read_table(self.spark, self.args.forecasts, FORECASTS_SCHEMA)

    @property
    def database(self) -> CatalogDatabase:
        return CatalogDatabase(self.spark, self.args.database)

    @property
    def target(self) -> Database:
        return (
            JdbcDatabase(self.spark, **json.loads(self.args.jdbc.read_text()))
            if self.args.jdbc
            else self.database
        )

    @property
    def settings(self) -> Settings:
        path = self.args.settings
        return Settings.from_dict(
            tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
        )


def historical(run: Run) -> DataFrame:
    """Publish clean events, the baseline and vulnerability scores as CSV."""
    args = run.args
    paths = (args.events, args.states, args.output)
    return run_historical(
        run.spark, *paths, run.settings, args.withhold_position, args.withhold or ()
    )


def budget(run: Run) -> DataFrame:
    """Publish the weather-adjusted budget as CSV and as a table."""
    args = run.args
    paths = (args.events, args.states, args.forecasts, args.output)
    return run_budget(run.spark, *paths, run.target, args.run_time, run.settings).tiers


def reports(run: Run) -> DataFrame:
    """Write the reports from a database, after loading published or newly computed results into it."""
    if published_dirs := run.args.published:
        load_results(read_published_tables(run.spark, *published_dirs), run.target)
    elif run.args.events:
        tables = build_result_tables(
            run.events, run.states, run.forecasts, run.args.run_time, run.settings
        )
        load_results(tables, run.target)
    return (
        union_reports(write_reports(run.target, run.args.output))
        .groupBy("report_name")
        .count()
    )


def refresh(run: Run) -> DataFrame:
    """Run all of the above from CSV exports, in stages that a restart skips."""
    args = run.args
    paths = (args.exports, args.states, args.forecasts, args.output)
    return run_full_refresh(
        run.spark, *paths, run.database, args.run_id, args.run_time, run.settings
    )


def countries(run: Run) -> DataFrame:
    """Score every country that has listed states."""
    return score_countries(
        run.events,
        run.states,
        run.args.output,
        replace(run.settings, country=run.args.country),
    )


def validate(run: Run) -> DataFrame:
    """Split the log into accepted and quarantined rows."""
    return (
        validate_event_log(run.events, run.args.output)
        .groupBy("rule_name")
        .sum("row_count")
    )


def deliver(run: Run) -> DataFrame:
    """Add one delivery of events to incrementally kept scores."""
    job = IncrementalScores(run.spark, run.args.output, run.states, run.settings)
    job.apply(run.args.run_id, run.events)
    return job.scores.read()


def merge(run: Run) -> DataFrame:
    """Merge revisions into the stored log, which the first run loads from the events."""
    event_log = EventLog(run.spark, run.args.output)
    if event_log.table.last_label() is None:
        event_log.load(run.events)
    event_log.merge(read_table(run.spark, run.args.revisions, REVISIONS_SCHEMA))
    return event_log.read()


def backfill(run: Run) -> DataFrame:
    """Store the budget of past days and extend the history of tiers."""
    budget_history = BudgetHistory(
        run.spark, f"{run.args.output}/budgets", run.settings
    )
    if run_dates := run.args.run_dates:
        budget_history.rebuild(run.events, run.states, run.forecasts, run_dates)
    else:
        budget_history.backfill(run.events, run.states, run.forecasts)
    tier_history = TierHistory(run.spark, f"{run.args.output}/tiers")
    tier_history.merge(budget_history.read(), complete=True)
    return tier_history.read()


def stream(run: Run) -> DataFrame:
    """Run a streaming job on a folder of arriving Parquet files."""
    job = STREAM_FACTORIES[run.args.name](run)
    job.start(run.args.source, run.args.every).awaitTermination()
    return job.result()


def query(run: Run) -> DataFrame:
    """Write the result of a ready-made query to a new Parquet folder."""
    all_queries()[run.args.name](run.spark, run.args.data).write.parquet(
        run.args.output
    )
    return run.spark.read.parquet(run.args.output)


COMMANDS = {
    historical: ("events", "states", "withhold-position", "withhold", "settings"),
    budget: (
        "events",
        "forecasts",
        "states",
        "database",
        "jdbc",
        "run-time",
        "settings",
    ),
    reports: ("states", "database", "jdbc", "run-time", "settings"),
    refresh: (
        "exports",
        "forecasts",
        "run-id",
        "states",
        "database",
        "run-time",
        "settings",
    ),
    countries: ("events", "states", "country", "settings"),
    validate: ("events",),
    deliver: ("events", "run-id", "states", "settings"),
    merge: ("events", "revisions"),
    backfill: ("events", "forecasts", "states", "run-dates", "settings"),
    stream: ("states", "settings"),
    query: (),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments. The returned `command` attribute is the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="perilscope", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    parsers = {
        command: subcommands.add_parser(command.__name__, help=command.__doc__)
        for command in COMMANDS
    }
    for command, options in COMMANDS.items():
        parsers[command].set_defaults(command=command)
        parsers[command].add_argument(
            "--output", required=True, help="the folder to publish to"
        )
        for option in options:
            parsers[command].add_argument(f"--{option}", **CLI_OPTIONS[option])

    source_group = parsers[reports].add_mutually_exclusive_group()
    source_group.add_argument(
        "--published",
        nargs=2,
        metavar=("HISTORICAL", "BUDGET"),
        help="load the two runs' output",
    )
    source_group.add_argument(
        "--events", help="or compute the results from this log and --forecasts"
    )
    parsers[reports].add_argument("--forecasts", help=CLI_OPTIONS["forecasts"]["help"])
    parsers[stream].add_argument("name", choices=STREAM_FACTORIES)
    parsers[stream].add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    parsers[stream].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parsers[stream].add_argument(
        "--events", help="the event log, for the budget stream"
    )
    parsers[query].add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    parsers[query].add_argument(
        "--data", required=True, help="the folder of the input tables"
    )

    args = parser.parse_args(argv)
    if args.command is stream and args.name == "budget" and not args.events:
        parser.error("the budget stream needs --events")
    if args.command is reports and bool(args.events) != bool(args.forecasts):
        parser.error("--events and --forecasts go together")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = parse_arguments(argv)
    args.command(Run(SparkSession.getActiveSession() or build_session(), args)).show(
        truncate=False
    )
