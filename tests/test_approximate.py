"""Test that approximate results are within their documented error bounds."""

import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from perilscope.config import PAIR_KEYS
from perilscope.plans import budget, profiling
from tests.support import collect_by_key, run_reference_sql


def value_at_rank(values, rank):
    return (
        np.sort(values)[min(max(rank, 1), len(values)) - 1] if len(values) else math.nan
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    events = pq.read_table(f"{data_dir}/disaster_events.parquet")
    profile = collect_by_key(
        profiling.approx_event_profile(spark, data_dir), "column_name"
    )
    assert list(profile) == events.column_names
    for name, row in profile.items():
        assert row.non_null == pc.count(events[name]).as_py()
        assert row.approx_distinct == pytest.approx(
            pc.count_distinct(events[name]).as_py(), rel=0.05, abs=2
        )


def test_damage_quantiles_are_within_rank_error_bound(spark, data_dir):
    events_with_damage = run_reference_sql(data_dir, "parsed_log").filter(
        "disaster_group = 'Natural' AND damage IS NOT NULL"
    )
    rows = events_with_damage.select(
        "hazard, damage, unnest([coalesce((start_year // 10 * 10)::TEXT, 'unknown'), 'all']) AS period"
    )
    estimates = collect_by_key(
        profiling.approx_damage_quantiles(spark, data_dir), "disaster_type", "period"
    )
    for key, damages in rows.df().groupby(["hazard", "period"]).damage:
        estimate, count = estimates.pop(key), len(damages)
        assert estimate.event_count == count
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[-3:], strict=True):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count + 1)
            assert (
                value_at_rank(damages, min_rank)
                <= value
                <= value_at_rank(damages, max_rank)
            )
    assert not estimates


def test_approx_budget_uses_medians_within_one_percent_rank_error(spark, data_dir):
    damages = (
        run_reference_sql(data_dir, "budget_log")
        .select(*PAIR_KEYS, "damage")
        .df()
        .set_index(list(PAIR_KEYS))
        .damage
    )

    def compute_median_bound(rank_fn):
        def approx_median(values):
            return value_at_rank(values.dropna(), rank_fn(values.count()))

        imputed = damages.where(
            damages.notna(),
            damages.groupby(list(PAIR_KEYS)).transform(approx_median).to_numpy(),
        )
        return (
            imputed.fillna(approx_median(imputed))
            .groupby(list(PAIR_KEYS))
            .agg(approx_median)
        )

    lower = compute_median_bound(lambda n: math.ceil(0.49 * n))
    upper = compute_median_bound(lambda n: math.floor(0.51 * n + 1))
    estimates = collect_by_key(budget.approx_budget(spark, data_dir), *PAIR_KEYS)
    exact_budget = (
        run_reference_sql(data_dir, "dated_budgets")
        .filter("isinf(run_date)")
        .select("* EXCLUDE (run_date)")
    )
    for exact in exact_budget.to_arrow_table().to_pylist():
        pair = exact["state"], exact["disaster_type"]
        estimate = estimates.pop(pair)
        assert lower[pair] <= estimate.avg_damage <= upper[pair]
        for name in ("total_events", "avg_events_per_year", "composite_prob"):
            assert estimate[name] == pytest.approx(exact[name])
        if exact["recommended_budget"]:
            scaled_budget = (
                exact["recommended_budget"] * estimate.avg_damage / exact["avg_damage"]
            )
            assert estimate.recommended_budget == pytest.approx(scaled_budget)
    assert not estimates
