"""Test each budget comparison against the reference SQL, run on both the original and the modified table."""

import pytest

from perilscope.config import PAIR_KEYS
from perilscope.plans import all_queries
from tests.support import assert_same_rows, run_reference_sql

# Query name -> (table it modifies, reference query that produces the modified table).
CHANGE_SCENARIOS = {
    "budget_without_duplicates": ("disaster_events", "log_without_duplicates"),
    "budget_after_revisions": ("disaster_events", "merge_event_revisions"),
    "budget_without_fallback": ("forecast_payloads", "usable_fetches"),
}


def query_budget_rows(data_dir, **table_overrides):
    budget = run_reference_sql(data_dir, "unstamped_budget", **table_overrides).select(
        *PAIR_KEYS, "recommended_budget", "risk_tier"
    )
    return {row[:2]: row[2:] for row in budget.fetchall()}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_ahead):
    return run_ahead(lambda name: all_queries()[name](spark, data_dir).collect())


@pytest.mark.parametrize("name", CHANGE_SCENARIOS)
def test_budget_change_matches_reference_sql(results, data_dir, name):
    table_name, query_name = CHANGE_SCENARIOS[name]
    before = query_budget_rows(data_dir)
    after = query_budget_rows(
        data_dir,
        **{table_name: run_reference_sql(data_dir, query_name).to_arrow_table()}
    )
    nulls = (None, None)
    rows = results[name].result()
    expected = [
        (*pair, *before.get(pair, nulls), *after.get(pair, nulls))
        for pair in before | after
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(
        row.budget_change == (row.budget_after or 0) - (row.budget_before or 0)
        for row in rows
    )
