"""Force quantile range narrowing on small datasets and check that every quantile remains exact."""

import random
from statistics import fmean, median

import numpy as np
import pytest

from perilscope.config import AFFECTED_COL, DAMAGE_COL
from perilscope.operators import imputation, quantiles
from perilscope.operators.backtest import backtest_budget
from perilscope.operators.baseline import compute_pair_baseline
from perilscope.sources.schemas import DOUBLE, INT, TEXT, build_schema
from tests.support import assert_same_rows, make_df


@pytest.fixture(autouse=True)
def tiny_limit(monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 20)


def test_narrowing_preserves_quantiles_and_shrinks_high_cardinality_groups(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.lognormvariate(5, 3) for _ in range(3000)],
        "crowded": [1000 + rng.random() / 100 for _ in range(3001)],
        "signed": [float(rng.randint(-50, 50)) for _ in range(500)],
        "extreme": [5e-324, -5e-324, 0.0, 1e300, -1e300, 1e-300],
        "constant": [7.0] * 100,
        "apart": [1.0, 1e9],
        "single": [4.0],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    value_counts_df = quantiles.count_values(
        make_df(spark, build_schema(name=TEXT, x=DOUBLE), rows), ["name"], "x"
    )
    probabilities = [0.25, 0.5, 0.9]
    narrowed_df = quantiles.narrow_to_quantiles(
        value_counts_df, ["name"], probabilities
    )

    quantile_rows = (
        narrowed_df.groupBy("name")
        .agg(*map(quantiles.weighted_quantile, probabilities))
        .collect()
    )
    for name, *values in quantile_rows:
        assert values == pytest.approx(
            np.quantile(groups[name], probabilities), rel=1e-14
        )
    sizes = dict(narrowed_df.groupBy("name").count().collect())
    assert all(sizes[name] < len(groups[name]) / 10 for name in ("wide", "crowded"))


def test_narrowing_preserves_two_stage_median_imputation(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for trial in range(150):
        pairs = {}
        for name in "ABCDE":
            observed = [
                float(round(rng.lognormvariate(3, 2)))
                for _ in range(rng.choice([0, 1, 2, 2, 4, 9]))
            ]
            pairs[name] = (
                observed if name != "E" else [],
                rng.choice([1, 1, 2, 6, 20]),
            )
        first_stage = [
            x
            for observed, null_count in pairs.values()
            if observed
            for x in observed + [median(observed)] * null_count
        ]
        for name, (observed, null_count) in pairs.items():
            years = [rng.randint(1990, 1999) for _ in range(len(observed) + null_count)]
            rows += [
                {
                    "trial": trial,
                    "state": name,
                    "disaster_type": "flood",
                    "start_year": year,
                    DAMAGE_COL: x,
                    AFFECTED_COL: x,
                }
                for year, x in zip(years, observed + [None] * null_count, strict=True)
            ]
            imputed = (
                observed + [median(observed or first_stage)] * null_count
                if first_stage
                else None
            )
            median_and_mean = (
                (median(imputed), fmean(imputed)) if imputed else (None, None)
            )
            year_stats = (min(years), max(years), len(years) / len(set(years)))
            expected.append(
                (trial, name, "flood", len(years), *median_and_mean, *year_stats)
            )

    schema = build_schema(
        trial=INT,
        state=TEXT,
        disaster_type=TEXT,
        start_year=INT,
        **{DAMAGE_COL: DOUBLE, AFFECTED_COL: DOUBLE},
    )
    assert_same_rows(
        compute_pair_baseline(
            make_df(spark, schema, rows), [DAMAGE_COL, AFFECTED_COL], scope=["trial"]
        ),
        expected,
    )


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the size of the largest group passed to each percentile aggregation during imputation."""
    sizes = []

    def narrow_and_record_size(value_counts_df, keys, *args):
        narrowed_df = quantiles.narrow_to_quantiles(value_counts_df, keys, *args)
        sizes.append(
            max(row["count"] for row in narrowed_df.groupBy(*keys).count().collect())
        )
        return narrowed_df

    monkeypatch.setattr(imputation, "narrow_to_quantiles", narrow_and_record_size)
    return sizes


def make_closely_spaced_pairs(spark):
    """Build 400 state-hazard pairs, each with 15 damage values between 1000 and 1006, plus one pair with null damage."""
    observed_df = spark.range(6000).selectExpr(
        "string(id % 400) AS state", "2014 + id % 7 AS year", "1000 + id / 1000 AS x"
    )
    events_df = observed_df.union(spark.range(1).selectExpr("'none'", "2014", "NULL"))
    return events_df.selectExpr(
        "state",
        "'flood' AS disaster_type",
        "int(year) AS start_year",
        f"x AS {DAMAGE_COL}",
    )


def test_global_median_of_closely_spaced_pairs_aggregates_few_rows(spark, group_sizes):
    baseline_df = compute_pair_baseline(make_closely_spaced_pairs(spark), [DAMAGE_COL])
    assert baseline_df.filter("state = 'none'").first().avg_damage == pytest.approx(
        1002.9995, rel=1e-14
    )
    assert len(group_sizes) == 2 and max(group_sizes) < 250


def test_backtest_replicates_only_narrowed_rows(spark, monkeypatch, group_sizes):
    narrowed_result = backtest_budget(make_closely_spaced_pairs(spark)).collect()
    assert max(group_sizes) < 1000
    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 10**6)
    assert_same_rows(narrowed_result, backtest_budget(make_closely_spaced_pairs(spark)))
    assert max(group_sizes) == 6000
