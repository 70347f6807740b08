"""Compare every query that can be expressed in plain SQL with its reference SQL statement."""

import re

import pytest

from perilscope.plans import all_queries
from perilscope.plans.sql import statement_names
from tests.support import assert_same_rows, run_reference_sql

QUERIES = all_queries()

# Queries whose last column is the run timestamp, mapped to the reference SQL for their other columns.
TIMESTAMPED_QUERIES = {
    "budget_recommendations": "unstamped_budget",
    "stream_budget_refresh": "unstamped_budget",
    "high_priority_risks": "unstamped_high_priority_risks",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_ahead):
    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    return run_ahead(run_query)


@pytest.mark.parametrize(
    "name", [name for name in statement_names() if name in QUERIES]
)
def test_query_matches_reference_sql(results, data_dir, name):
    (columns, rows), expected = results[name].result(), run_reference_sql(
        data_dir, name
    )
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_budget_matches_reference_sql_excluding_run_timestamp(results, data_dir, name):
    columns, rows = results[name].result()
    [run_timestamp] = {row.last_updated for row in rows}
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", run_timestamp)
    assert_same_rows(
        [row[:-1] for row in rows],
        run_reference_sql(data_dir, TIMESTAMPED_QUERIES[name])
        .select(*columns[:-1])
        .fetchall(),
    )
