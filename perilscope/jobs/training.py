"""Train predictive models and publish their evaluation metrics against the rule-based baselines."""

from pyspark.sql import DataFrame

from perilscope.config import BUDGET_PROFILE, CleaningProfile
from perilscope.models.damage import (
    fit_damage_model,
    compute_test_errors,
    predict_damage,
    split_events,
)
from perilscope.models.occurrence import compute_brier_scores, predict_occurrence
from perilscope.operators.baseline import count_events_per_year
from perilscope.operators.selection import select_events
from perilscope.runtime import run_concurrently, materialize, stage
from perilscope.sources.csv_files import write_csv


def train_damage_model(
    events_df: DataFrame,
    states_df: DataFrame,
    output_dir: str,
    profile: CleaningProfile = BUDGET_PROFILE,
) -> DataFrame:
    """Train the model, overwrite `model` and `test_errors` under `output_dir`, and return per-event predictions."""
    examples_df = stage(split_events(select_events(events_df, states_df, profile)))
    model_df = fit_damage_model(examples_df, states_df, profile)
    predictions_df = predict_damage(examples_df, model_df)
    run_concurrently(
        events_df.sparkSession,
        lambda: model_df.write.parquet(f"{output_dir}/model", mode="overwrite"),
        lambda: write_csv(
            compute_test_errors(examples_df, predictions_df),
            f"{output_dir}/test_errors",
        ),
    )
    return predictions_df


def evaluate_occurrence_model(
    events_df: DataFrame,
    states_df: DataFrame,
    output_dir: str,
    profile: CleaningProfile = BUDGET_PROFILE,
) -> DataFrame:
    """Overwrite `test_errors` under `output_dir` with per-year Brier scores, and return the predictions."""
    predictions_df = materialize(
        predict_occurrence(
            count_events_per_year(select_events(events_df, states_df, profile))
        )
    )
    write_csv(
        compute_brier_scores(predictions_df), f"{output_dir}/test_errors", ["test_year"]
    )
    return predictions_df
