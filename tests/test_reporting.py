"""Tests for reports built from published files, using catalog and JDBC databases."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from perilscope.config import RAW_DAMAGE_COL
from perilscope.jobs.budget import run_budget
from perilscope.jobs.historical import run_historical
from perilscope.jobs.reporting import (
    BUDGET_REPORTS,
    REPORTS,
    write_reports,
    load_results,
    read_published_tables,
)
from perilscope.plans.budget import reports_from_published_results
from perilscope.sources.databases import CatalogDatabase, JdbcDatabase
from perilscope.sources.schemas import (
    EVENTS_SCHEMA,
    FORECASTS_SCHEMA,
    MissingColumnsError,
)
from tests.support import (
    assert_same_rows,
    event,
    run_reference_sql,
    parse_timestamp,
    write_parquet_rows,
)

SPECIAL_CHARS_LOCATION = 'Assam, "haute vallée",\nnord'
SAMPLE_EVENTS = [
    event(
        1,
        "Flood",
        SPECIAL_CHARS_LOCATION,
        2000,
        900,
        total_deaths="5",
        total_affected="70",
    ),
    event(
        2,
        "Flood",
        "Assam",
        2000,
        0.1 + 0.2,
        entered_at=parse_timestamp("2026-01-08 02:30:01.000007"),
    ),
    event(3, "Storm", "Assam", 2001, 100, total_deaths="1", total_affected="10"),
    event(4, "Storm", "Odisha", None, 100),
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("published")
    events_path = write_parquet_rows(
        base_dir / "log.parquet", EVENTS_SCHEMA, SAMPLE_EVENTS
    )
    fetches_path = write_parquet_rows(base_dir / "feed.parquet", FORECASTS_SCHEMA, [])
    run_historical(
        spark,
        events_path,
        None,
        f"{base_dir}/historical",
        withheld_pairs=[("Assam", "Flood")],
    )
    run_budget(
        spark,
        events_path,
        None,
        fetches_path,
        f"{base_dir}/budget",
        CatalogDatabase(spark, "published", f"{base_dir}/db"),
    )
    write_parquet_rows(events_path, EVENTS_SCHEMA, [])
    return f"{base_dir}/historical", f"{base_dir}/budget"


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_builds_tables_views_and_reports_from_published_files_only(
    spark, tmp_path, published, kind
):
    def open_database():
        # Derby ships with Spark and runs in-process, so no database server is needed.
        derby = JdbcDatabase(spark, "jdbc:derby:memory:reporting;create=true")
        return (
            derby
            if kind == "jdbc"
            else CatalogDatabase(spark, "reporting", f"{tmp_path}/tables")
        )

    results = read_published_tables(spark, *published)
    load_results(
        {name: df.selectExpr("*", "1 AS outdated") for name, df in results.items()},
        open_database(),
    )
    load_results(results, open_database())

    database = open_database()
    clean_df = database.read_table("disaster_events_clean").select(
        "location", "start_year", "total_damage_usd", "entered_at"
    )
    expected = [
        (
            row["location"],
            row["start_year"],
            float(row[RAW_DAMAGE_COL]),
            row.get("entered_at"),
        )
        for row in SAMPLE_EVENTS
    ]
    assert_same_rows(clean_df, expected)
    assert_same_rows(
        database.read_table("state_risk_summary"), [("Assam", 0.0), ("Odisha", None)]
    )
    assert_same_rows(
        database.read_table("top_state_hazard"),
        [("Assam", "Storm", 0.0, 1), ("Odisha", "Storm", None, 1)],
    )
    reports = write_reports(database, f"{tmp_path}/reports")
    assert reports["financial_exposure"].orderBy("position").first() == (
        1,
        "Assam",
        "Flood",
        450.15,
    )
    assert_same_rows(
        database.read_table("state_budget_summary"), reports["state_budget_summary"]
    )
    assert_same_rows(
        database.read_table("high_priority_risks").select("state", "risk_tier"),
        [("Assam", "Critical")],
    )

    database.replace_table(
        "budget_recommendations",
        results["budget_recommendations"].filter("state = 'Odisha'"),
    )
    assert_same_rows(
        database.read_table("state_budget_summary"), [("Odisha", None, None)]
    )


def test_missing_table_or_column_raises_before_loading(spark, tmp_path, published):
    with pytest.raises(AnalysisException, match="budget_recommendations"):
        read_published_tables(spark, published[0], str(tmp_path))
    shutil.copytree(
        published[0], tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    [scores_path] = (tmp_path / "copy" / "vulnerability_scores").glob("*.csv")
    scores_path.write_text("state,disaster_type\nAssam,Flood\n")
    with pytest.raises(MissingColumnsError, match="historical_vulnerability_index"):
        read_published_tables(spark, f"{tmp_path}/copy", published[1])


def test_query_unions_all_reports_with_one_pair_excluded(spark, data_dir):
    union_df = reports_from_published_results(spark, data_dir)
    actual = union_df.collect()
    scores_df = spark.createDataFrame(
        run_reference_sql(data_dir, "drop_ranked_pair").to_arrow_table()
    )
    expected = []
    for report, table_name in (REPORTS | BUDGET_REPORTS).items():
        query_name = report.__name__.replace("high_priority", "unstamped_high_priority")
        uses_scores = table_name == "vulnerability_scores"
        report_table = (
            report(scores_df).toArrow()
            if uses_scores
            else run_reference_sql(data_dir, query_name).to_arrow_table()
        )
        expected += [
            (report.__name__, *map(row.get, union_df.columns[1:]))
            for row in report_table.to_pylist()
        ]
    assert_same_rows(actual, expected)
