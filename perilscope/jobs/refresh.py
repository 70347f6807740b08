"""Restartable end-to-end refresh from CSV exports to published result tables and views."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, count, sort_array

from perilscope.config import DEFAULT_SETTINGS, Settings
from perilscope.jobs.budget import BUDGET_TABLE
from perilscope.jobs.historical import HistoricalTables, build_tables_from_selected
from perilscope.jobs.reporting import create_views
from perilscope.operators.budget import budget_of_selected
from perilscope.operators.selection import select_for_both_runs
from perilscope.runtime import run_concurrently
from perilscope.sources.csv_exports import (
    select_valid_events,
    parse_export_lines,
    read_export_lines,
    rejected_lines,
    clear_valid_line_text,
)
from perilscope.sources.databases import CatalogDatabase
from perilscope.sources.schemas import FORECASTS_SCHEMA
from perilscope.sources.states import read_states
from perilscope.sources.tables import read_table
from perilscope.sources.versioned import VersionedTable

PARSED_LINES_TABLE = "parsed_lines"
REJECTED_LINES_TABLE = "rejected_lines"
RESULT_TABLES = (*HistoricalTables._fields, BUDGET_TABLE)


def run_full_refresh(
    spark: SparkSession,
    exports_path: str,
    states_path: str | None,
    forecasts_path: str,
    output: str,
    database: CatalogDatabase,
    run_id: str,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse the exports, publish all results, and return an overview per state.

    Every output is a `VersionedTable` under `output`, with its version labeled `run_id`. Rerunning
    with the same `run_id` skips tables that are already written. The tables in `database` are
    pointed at the new files only after all results are complete.
    """
    states_df = read_states(spark, states_path)
    forecasts_df = read_table(spark, forecasts_path, FORECASTS_SCHEMA)
    tables = {
        name: VersionedTable(spark, f"{output}/{name}")
        for name in (PARSED_LINES_TABLE, REJECTED_LINES_TABLE, *RESULT_TABLES)
    }
    pending = {name for name, table in tables.items() if table.version(run_id) is None}

    def publish(results: dict[str, DataFrame]) -> None:
        names = pending & results.keys()
        run_concurrently(
            spark,
            *(partial(tables[name].replace, results[name], run_id) for name in names),
        )

    if PARSED_LINES_TABLE in pending:
        publish(
            {
                PARSED_LINES_TABLE: clear_valid_line_text(
                    parse_export_lines(read_export_lines(spark, exports_path))
                )
            }
        )
    parsed_df = tables[PARSED_LINES_TABLE].read(as_of=run_id)
    if pending.intersection(RESULT_TABLES):
        historical_events_df, budget_events_df = select_for_both_runs(
            select_valid_events(parsed_df), states_df, settings
        )

    def publish_historical() -> None:
        if pending.intersection(HistoricalTables._fields):
            publish(
                build_tables_from_selected(historical_events_df, settings)._asdict()
            )

    def publish_budget() -> None:
        if BUDGET_TABLE in pending:
            publish(
                {
                    BUDGET_TABLE: budget_of_selected(
                        budget_events_df, states_df, forecasts_df, run_time, settings
                    )
                }
            )

    run_concurrently(
        spark,
        publish_historical,
        publish_budget,
        lambda: publish({REJECTED_LINES_TABLE: rejected_lines(parsed_df)}),
    )

    for name in RESULT_TABLES:
        database.point_table_at(name, tables[name].version(run_id).path)
    create_views(database)
    return state_overview(database)


def state_overview(database: CatalogDatabase) -> DataFrame:
    """Return each state's risk, top hazards, budget and high-priority pair count from the views."""
    top_hazards = array_join(sort_array(collect_list("disaster_type")), "|").alias(
        "top_hazards"
    )
    high_priority_count = count("*").alias("high_priority_pairs")
    return (
        database.read_table("state_risk_summary")
        .join(
            database.read_table("top_state_hazard").groupBy("state").agg(top_hazards),
            "state",
        )
        .join(database.read_table("state_budget_summary"), "state", "full")
        .join(
            database.read_table("high_priority_risks")
            .groupBy("state")
            .agg(high_priority_count),
            "state",
            "left",
        )
        .fillna({"high_priority_pairs": 0})
    )
