"""Validate each fitted model against its defining equations, a brute-force search or held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from perilscope.config import BUDGET_PROFILE, PAIR_KEYS
from perilscope.jobs.training import evaluate_occurrence_model, train_damage_model
from perilscope.models.clusters import cluster_risk_profiles
from perilscope.models.damage import fit_damage_model, predict_damage, split_events
from perilscope.models.factors import fit_damage_factors
from perilscope.models.occurrence import predict_occurrence
from perilscope.models.tail import fit_damage_tails
from perilscope.models.trend import fit_frequency_trends
from perilscope.operators.selection import select_events
from perilscope.operators.vulnerability import SCORE_SOURCE_COLUMNS
from perilscope.plans import models
from perilscope.sources.schemas import EVENTS_SCHEMA
from perilscope.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    event,
    make_df,
    run_reference_sql,
    table,
)

DAMAGE_SCHEMA = "state string, disaster_type string, total_damage_usd double"
YEARLY_COUNTS_SCHEMA = (
    "state string, disaster_type string, start_year int, events_in_year bigint"
)
SCORE_COLUMNS = list(SCORE_SOURCE_COLUMNS)


@pytest.fixture(scope="module")
def log(data_dir):
    return (
        run_reference_sql(data_dir, "budget_log")
        .select(*PAIR_KEYS, "start_year", "damage")
        .df()
    )


def test_damage_factors_reproduce_state_and_hazard_totals(spark, data_dir, log):
    fitted_pdf = models.state_hazard_damage_factors(spark, data_dir).toPandas()
    for key in PAIR_KEYS:
        totals = (
            (fitted_pdf.known_events * fitted_pdf.fitted_damage)
            .groupby(fitted_pdf[key])
            .sum()
        )
        assert totals.to_dict() == pytest.approx(
            log[log.damage > 0].groupby(key).damage.sum().to_dict(), rel=1e-9
        )
    assert (
        np.linalg.matrix_rank(
            fitted_pdf.pivot(
                index="state", columns="disaster_type", values="fitted_damage"
            )
        )
        == 1
    )


def test_damage_factors_extrapolate_only_within_connected_components(spark):
    rows = [
        ("A", "flood", 1e9),
        ("A", "storm", 2),
        ("B", "storm", 6e7),
        ("C", "quake", 5),
        ("C", "quake", 7),
    ]
    fitted_df = fit_damage_factors(table(spark, DAMAGE_SCHEMA, rows))
    expected = [
        ("A", "flood", 1, 1e9, 1e9),
        ("A", "storm", 1, 2.0, 2.0),
        ("B", "storm", 1, 6e7, 6e7),
    ]
    assert_same_rows(
        fitted_df,
        [*expected, ("B", "flood", 0, None, 3e16), ("C", "quake", 2, 6.0, 6.0)],
    )


def assert_valid_trend_fits(fits, yearly_pdf):
    years = np.arange(yearly_pdf.start_year.min(), yearly_pdf.start_year.max() + 1)
    pair_groups = yearly_pdf.groupby(list(PAIR_KEYS))
    eligible = {
        pair: group
        for pair, group in pair_groups
        if group.events_in_year.sum() >= 10 and len(group) >= 3
    }
    assert fits.keys() == eligible.keys()
    for pair, group in eligible.items():
        means = fits[pair].next_year_rate * fits[pair].yearly_growth ** (
            years - years[-1] - 1.0
        )
        assert means.sum() == pytest.approx(group.events_in_year.sum(), rel=1e-9)
        assert means @ (years - years[0]) == pytest.approx(
            group.events_in_year @ (group.start_year - years[0]), rel=1e-8
        )


def test_trend_fits_satisfy_likelihood_equations(spark, data_dir, log):
    yearly_pdf = (
        log.groupby([*PAIR_KEYS, "start_year"])
        .size()
        .reset_index(name="events_in_year")
    )
    assert_valid_trend_fits(
        collect_by_key(models.frequency_trend_model(spark, data_dir), *PAIR_KEYS),
        yearly_pdf,
    )


def test_fits_flat_and_steep_trends(spark):
    counts = {
        "flat": (5, 5, 5),
        "rising": (1, 1, 10**6),
        "falling": (10**6, 1, 1),
        "thin": (1, 1, 1),
    }
    rows = [
        (name, "flood", 2000 + offset, count)
        for name in counts
        for offset, count in enumerate(counts[name])
    ]
    yearly_df = table(spark, YEARLY_COUNTS_SCHEMA, rows)
    fits = collect_by_key(fit_frequency_trends(yearly_df), *PAIR_KEYS)
    assert_valid_trend_fits(fits, yearly_df.toPandas())
    assert fits["flat", "flood"].yearly_growth == 1


def assert_valid_tail_fit(fit, damages):
    threshold = np.sort(damages)[math.ceil(9 * len(damages) / 10) - 1]
    excess = damages[damages > threshold] - threshold
    assert (fit.known_events, fit.threshold, fit.tail_events) == (
        len(damages),
        threshold,
        len(excess),
    )
    if len(excess) < 20:
        assert fit[-3:] == (None, None, None)
        return

    def log_likelihood(shape, scale):
        return np.mean(
            -np.log(scale) - (1 + 1 / shape) * np.log1p(shape * excess / scale)
        )

    perturbations = np.array([0.9999, 1, 1.0001])
    shapes = [
        *np.linspace(0.01, 3, 30),
        *np.clip(fit.tail_shape * perturbations, 0.01, 3),
    ]
    scales = fit.tail_scale * np.array([*np.logspace(-3, 3, 40), *perturbations])
    assert (
        log_likelihood(fit.tail_shape, fit.tail_scale)
        >= max(log_likelihood(a, b) for a in shapes for b in scales) - 1e-12
    )
    survival = (
        1 + fit.tail_shape * (fit.damage_1_in_1000 - threshold) / fit.tail_scale
    ) ** (-1 / fit.tail_shape)
    assert survival * len(excess) / len(damages) == pytest.approx(0.001)


def test_tail_fits_maximise_likelihood(spark, data_dir, log):
    fits = collect_by_key(
        models.extreme_loss_tail_model(spark, data_dir), "disaster_type"
    )
    for hazard, damages in log[log.damage > 0].groupby("disaster_type").damage:
        assert_valid_tail_fit(fits[hazard], damages.to_numpy())


def test_tail_shape_stays_within_bounds(spark):
    uniform = np.random.default_rng(1).random(1000)
    samples = {
        "light": uniform,
        "wild": uniform**-6,
        "few": uniform[:70],
        "tied": np.array([1.0] * 270 + [2.0] * 30),
    }
    rows = [
        ("A", hazard, damage)
        for hazard, damages in samples.items()
        for damage in damages
    ]
    fits = collect_by_key(
        fit_damage_tails(table(spark, DAMAGE_SCHEMA, rows)), "disaster_type"
    )
    for hazard, damages in samples.items():
        assert_valid_tail_fit(fits[hazard], damages)
    assert (fits["light"].tail_shape, fits["wild"].tail_shape) == (0.01, 3)


def test_weather_multipliers_match_grid_search_over_full_likelihood(spark, data_dir):
    fits = collect_by_key(
        models.weather_amplifier_fit(spark, data_dir), "disaster_type"
    )
    for hazard, cases in (
        run_reference_sql(data_dir, "weather_cases").df().groupby("disaster_type")
    ):
        fit = fits.pop(hazard)
        event_counts = cases.events.to_numpy()
        assert (fit.case_count, fit.event_count) == (len(cases), event_counts.sum())
        if event_counts.sum() < 10:
            assert fit.weather_multiplier is None
            continue
        alphas = np.append(np.linspace(0, 20, 401), fit.weather_multiplier - 1)
        rates = cases.poisson_lambda.to_numpy() * (1 + np.outer(alphas, cases.severity))
        means = rates * event_counts.sum() / rates.sum(axis=1, keepdims=True)
        log_likelihoods = (event_counts * np.log(means) - means).sum(axis=1)
        assert log_likelihoods[-1] >= log_likelihoods.max() - 1e-9
    assert not fits


def assert_valid_clusters(clusters_pdf):
    points = clusters_pdf[SCORE_COLUMNS].to_numpy()
    centroids = clusters_pdf.groupby("cluster_id")[SCORE_COLUMNS].mean()
    assert list(centroids.index) == list(range(min(4, len(np.unique(points, axis=0)))))
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert clusters_pdf.centre_distance.to_numpy() == pytest.approx(
        distances[range(len(points)), clusters_pdf.cluster_id]
    )
    assert clusters_pdf.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1)
    )
    assert (clusters_pdf.centre_distance**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    clusters_df = models.risk_profile_clusters(spark, data_dir)
    assert_valid_clusters(clusters_df.toPandas())
    assert_same_rows(cluster_risk_profiles(clusters_df.repartition(5)), clusters_df)


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_one_cluster_per_point_when_at_most_k_distinct_points(spark, distinct_points):
    rows = [
        (str(i), "Flood", min(i, distinct_points - 1) / 4, 0, 0, 0) for i in range(50)
    ]
    schema = "state string, disaster_type string, " + ", ".join(
        f"{name} double" for name in SCORE_COLUMNS
    )
    clusters_pdf = cluster_risk_profiles(
        table(spark, schema, [*rows, ("undated", "Flood", 1, 1, 1, None)])
    ).toPandas()
    assert len(clusters_pdf) == 50
    assert_valid_clusters(clusters_pdf)


def test_damage_model_beats_median_baseline_and_can_be_reloaded(
    spark, data_dir, log, tmp_path
):
    tables = Tables(spark, data_dir)
    predictions_df = train_damage_model(tables.events, tables.states, str(tmp_path))
    predictions_pdf = predictions_df.toPandas()
    assert len(predictions_pdf) == len(log)
    assert (
        np.isfinite(predictions_pdf.predicted_damage).all()
        and (predictions_pdf.predicted_damage >= 0).all()
    )

    train = predictions_pdf[predictions_pdf.split == "train"]
    test = predictions_pdf[predictions_pdf.split == "test"]
    medians = test.join(
        train.groupby(list(PAIR_KEYS)).known_damage.median().rename("rule"),
        on=list(PAIR_KEYS),
    ).rule
    estimates = (test.predicted_damage, medians.fillna(train.known_damage.median()))
    model_error, baseline_error = (
        (np.log1p(estimate) - np.log1p(test.known_damage)).abs().mean()
        for estimate in estimates
    )
    assert model_error <= 0.85 * baseline_error
    [report_path] = (tmp_path / "test_errors").glob("*.csv")
    assert list(pd.read_csv(report_path).iloc[0]) == pytest.approx(
        [len(test), model_error, baseline_error]
    )

    events_df = split_events(
        select_events(tables.events, tables.states, BUDGET_PROFILE)
    )
    assert_same_rows(
        predict_damage(events_df, spark.read.parquet(f"{tmp_path}/model")),
        predictions_df,
    )


def test_held_out_damage_does_not_leak_into_predictions(spark, states):
    def fit_and_predict(held_out_damage):
        rows = [
            event(i, damage=i**2, total_deaths=str(i), magnitude=i / 2)
            for i in range(30)
        ]
        rows += [event(30, year=2016, damage=held_out_damage)]
        rows += [event(31, "Storm", "Odisha", None, -5, magnitude=math.inf)]
        events_df = split_events(
            select_events(make_df(spark, EVENTS_SCHEMA, rows), states, BUDGET_PROFILE)
        )
        return predict_damage(events_df, fit_damage_model(events_df, states)).select(
            "event_id", "split", "predicted_damage"
        )

    assert_same_rows(fit_and_predict(1), fit_and_predict(10**12))


def test_occurrence_model_beats_poisson_baseline(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    predictions_df = evaluate_occurrence_model(
        tables.events, tables.states, str(tmp_path)
    )
    columns = "test_year, state, disaster_type, actual_events > 0, poisson_prob"
    backtest = run_reference_sql(data_dir, "budget_backtest").select(columns)
    assert_same_rows(predictions_df.drop("predicted_prob"), backtest.fetchall())

    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_prob.between(0, 1).all()
    brier_scores = (
        predictions_pdf[["predicted_prob", "poisson_prob"]]
        .sub(predictions_pdf.occurred, axis=0)
        .pow(2)
        .mean()
    )
    assert brier_scores.predicted_prob <= 0.85 * brier_scores.poisson_prob
    [report_path] = (tmp_path / "test_errors").glob("*.csv")
    assert list(pd.read_csv(report_path).test_year) == list(range(2016, 2026))


def test_future_events_do_not_leak_into_occurrence_predictions(spark):
    past_rows = [
        ("A", "flood", -9000, 1),
        ("A", "flood", 2010, 3),
        ("B", "flood", 2017, 1),
    ]
    future_rows = [
        ("A", "flood", 2020, 50),
        ("C", "storm", 2020, 9),
        ("B", "flood", 2030, 2),
    ]
    past_only_df, with_future_df = (
        predict_occurrence(table(spark, YEARLY_COUNTS_SCHEMA, rows))
        .where("test_year <= 2020")
        .drop("occurred")
        for rows in (past_rows, past_rows + future_rows)
    )
    assert_same_rows(past_only_df, with_future_df)
