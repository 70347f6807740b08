"""The reporting run: result tables in a database, views over them, and the standard reports."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from perilscope.config import (
    DEFAULT_SETTINGS,
    VULNERABILITY_INDEX_COL,
    PAIR_KEYS,
    Settings,
)
from perilscope.functions.building import create_literal_df
from perilscope.jobs.budget import BUDGET_TABLE
from perilscope.jobs.historical import build_tables_from_selected
from perilscope.operators import reports
from perilscope.operators.budget import BUDGET_COLUMNS, budget_of_selected
from perilscope.operators.selection import select_for_both_runs
from perilscope.operators.vulnerability import SCORE_SOURCE_COLUMNS
from perilscope.runtime import run_concurrently, materialize, stage
from perilscope.sources.csv_files import read_csv_by_header
from perilscope.sources.databases import Database
from perilscope.sources.schemas import RESULT_TYPES, require_columns, cast_result_types

# Each result table, and the columns that the views and reports need of it.
REQUIRED_COLUMNS = {
    "disaster_events_clean": (*PAIR_KEYS, "start_year"),
    "historical_baseline": (*PAIR_KEYS, *SCORE_SOURCE_COLUMNS.values()),
    "vulnerability_scores": (*PAIR_KEYS, VULNERABILITY_INDEX_COL),
    BUDGET_TABLE: BUDGET_COLUMNS,
}

# Standard SQL, for any database. LIKE also works on the types for long texts, which = may not.
VIEWS = {
    "state_risk_summary": """
        SELECT `state`, SUM(`historical_vulnerability_index`) AS `total_state_risk` FROM {scores} GROUP BY `state`
    """,
    "top_state_hazard": """
        SELECT pairs.`state`, `disaster_type`, `historical_vulnerability_index`, 1 AS `hazard_rank`
        FROM {scores} pairs
        JOIN (SELECT `state`, MAX(`historical_vulnerability_index`) AS peak FROM {scores} GROUP BY `state`) peaks
            ON pairs.`state` = peaks.`state`
        WHERE `historical_vulnerability_index` = peak OR peak IS NULL
    """,
    "state_budget_summary": """
        SELECT `state`, SUM(`recommended_budget`) AS `total_required_budget`,
            AVG(`composite_prob`) AS `avg_occurrence_probability`
        FROM {budget} GROUP BY `state`
    """,
    "high_priority_risks": """
        SELECT * FROM {budget} WHERE `risk_tier` LIKE 'High' OR `risk_tier` LIKE 'Critical'
        ORDER BY `recommended_budget` DESC, `state`, `disaster_type`
    """,
}

# Each report, and the table that it runs on.
REPORTS = {
    reports.total_risk_by_state: "vulnerability_scores",
    reports.top_hazard_per_state: "vulnerability_scores",
    reports.most_frequent_hazards: "historical_baseline",
    reports.financial_exposure: "historical_baseline",
    reports.human_impact: "historical_baseline",
    reports.vulnerability_tier: "vulnerability_scores",
    reports.percent_of_state_risk: "vulnerability_scores",
    reports.rolling_event_count: "disaster_events_clean",
}
BUDGET_REPORTS = {
    reports.state_budget_summary: BUDGET_TABLE,
    reports.high_priority_risks: BUDGET_TABLE,
}


def create_views(database: Database) -> None:
    """Define the views. They refer to tables by name, so they show a replaced table's new rows."""
    scores = database.qualify("vulnerability_scores")
    budget = database.qualify(BUDGET_TABLE)
    for name, query in VIEWS.items():
        database.define_view(name, query.format(scores=scores, budget=budget))


def build_result_tables(
    events: DataFrame,
    states: DataFrame,
    fetches: DataFrame,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """The results of the historical run and of the budget run, by table name."""
    for_history, for_budget = select_for_both_runs(events, states, settings)
    historical, budget = run_concurrently(
        events.sparkSession,
        lambda: build_tables_from_selected(for_history, settings),
        lambda: materialize(
            budget_of_selected(for_budget, states, fetches, run_time, settings)
        ),
    )
    return historical._asdict() | {BUDGET_TABLE: budget}


def read_published_tables(
    spark: SparkSession, historical_folder: str, budget_folder: str
) -> dict[str, DataFrame]:
    """The CSV results of the two runs by table name, read in full so that any fault shows now."""

    def read(name: str) -> tuple[str, DataFrame]:
        path = f"{budget_folder if name == BUDGET_TABLE else historical_folder}/{name}"
        rows = read_csv_by_header(spark, path, RESULT_TYPES)
        require_columns(rows, REQUIRED_COLUMNS[name], path)
        return name, stage(rows)

    return dict(
        run_concurrently(spark, *(partial(read, name) for name in REQUIRED_COLUMNS))
    )


def load_results(tables: Mapping[str, DataFrame], database: Database) -> None:
    """Replace the result tables and the views. Many databases drop no table while a view uses it."""
    for name in VIEWS:
        database.drop_view(name)
    loads = (
        partial(database.replace_table, name, cast_result_types(rows))
        for name, rows in tables.items()
    )
    run_concurrently(database.spark, *loads)
    create_views(database)


def write_reports(
    database: Database,
    folder: str,
    chosen: Mapping[Callable, str] = REPORTS | BUDGET_REPORTS,
) -> dict[str, DataFrame]:
    """Run reports on the tables of `database`, overwrite each as Parquet, and return them as written."""
    spark = database.spark

    def deliver(
        report: Callable[[DataFrame], DataFrame], table: str
    ) -> tuple[str, DataFrame]:
        rows = report(database.read_table(table))
        path = f"{folder}/{report.__name__}"
        rows.write.parquet(path, mode="overwrite")
        return report.__name__, spark.read.schema(rows.schema).parquet(path)

    return dict(
        run_concurrently(
            spark,
            *(partial(deliver, report, table) for report, table in chosen.items()),
        )
    )


def union_reports(delivered: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all reports under their `report_name`, with null in the columns that a report lacks."""
    named = (
        rows.select(lit(name).alias("report_name"), "*")
        for name, rows in delivered.items()
    )
    return reduce(
        lambda earlier, later: earlier.unionByName(later, allowMissingColumns=True),
        named,
    )


def run_reports(
    tables: Mapping[str, DataFrame], database: Database, report_folder: str
) -> DataFrame:
    """Load the result tables and deliver the reports on the historical results.

    Returns an inventory: the rows and distinct states found on reading each published object.
    """
    load_results(tables, database)
    published = {("table", name): database.read_table(name) for name in tables}
    published |= {("view", name): database.read_table(name) for name in VIEWS}
    published |= {
        ("report", name): rows
        for name, rows in write_reports(database, report_folder, REPORTS).items()
    }
    return _build_inventory(published)


def _build_inventory(published: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    states = reduce(
        lambda earlier, later: earlier.union(later),
        (
            rows.selectExpr(
                f"'{kind}' AS object_kind",
                f"'{name}' AS object_name",
                "state",
                "1 AS weight",
            )
            for (kind, name), rows in published.items()
        ),
    )
    # A weightless row for each object keeps the empty ones in the result.
    listed = [
        {"object_kind": kind, "object_name": name, "weight": 0}
        for kind, name in published
    ]
    return (
        states.union(
            create_literal_df(
                states.sparkSession, listed, states.schema.toNullable().toDDL()
            )
        )
        .groupBy("object_kind", "object_name")
        .agg(
            F.sum("weight").alias("row_count"),
            count_distinct("state").alias("state_count"),
        )
    )
