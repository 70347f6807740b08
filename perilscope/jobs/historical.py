"""Historical job: produce cleaned events, a baseline and vulnerability scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import (
    DEFAULT_SETTINGS,
    VULNERABILITY_INDEX_COL,
    MEASURE_COLS,
    PAIR_KEYS,
    Settings,
)
from perilscope.functions.building import create_literal_df
from perilscope.operators.baseline import compute_pair_baseline, summarise_pairs
from perilscope.operators.imputation import (
    YEAR_COLUMN,
    compute_measure_stats,
    fill_measures,
    count_measure_values,
)
from perilscope.operators.ranking import descending_order
from perilscope.operators.selection import select_events
from perilscope.operators.vulnerability import (
    SCORE_COLUMNS,
    score_vulnerability,
    exclude_pairs,
    withhold_position,
)
from perilscope.runtime import run_concurrently, materialize, stage
from perilscope.sources.csv_files import read_csv, write_csv
from perilscope.sources.partitions import overwrite_partitions
from perilscope.sources.states import read_states
from perilscope.sources.tables import read_events

ALL_COUNTRIES = Settings(country=None)


class HistoricalTables(NamedTuple):
    """The outputs of the historical job. Field names match the published table names."""

    disaster_events_clean: DataFrame
    historical_baseline: DataFrame
    vulnerability_scores: DataFrame


def build_historical_tables(
    events: DataFrame, states: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> HistoricalTables:
    """Build the historical tables from raw events, tagging and parsing the events only once."""
    return build_tables_from_selected(
        stage(select_events(events, states, settings.historical_profile)), settings
    )


def build_tables_from_selected(
    selected_events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> HistoricalTables:
    """Build all three tables from the same value counts of the staged events, so they are consistent."""
    selected_events = selected_events.drop("matched_states")
    measure_stats = materialize(
        compute_measure_stats(
            materialize(
                count_measure_values(selected_events, [*MEASURE_COLS, YEAR_COLUMN])
            )
        )
    )
    clean_events, baseline = run_concurrently(
        selected_events.sparkSession,
        lambda: fill_measures(selected_events, measure_stats),
        lambda: materialize(
            score_vulnerability(summarise_pairs(measure_stats), settings.weights)
        ),
    )
    return HistoricalTables(clean_events, baseline, baseline.select(*SCORE_COLUMNS))


def run_historical(
    spark: SparkSession,
    events_path: str,
    states_path: str | None,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    withheld_position: int | None = None,
    withheld_pairs: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Overwrite the three tables as CSV under `output_dir` and return the published scores.

    The pair ranked at `withheld_position` and any (state, hazard) in `withheld_pairs` are excluded
    from the published scores. They remain in the other two tables, and scores are not recomputed.
    """
    events = read_events(spark, events_path)
    states = read_states(spark, states_path)
    clean_events, baseline, scores = build_historical_tables(events, states, settings)
    if withheld_position is not None:
        scores = withhold_position(scores, withheld_position)
    if withheld_pairs:
        excluded_keys = [
            dict(zip(PAIR_KEYS, pair, strict=True)) for pair in withheld_pairs
        ]
        scores = exclude_pairs(
            scores,
            create_literal_df(
                spark, excluded_keys, "state string, disaster_type string"
            ),
        )
    run_concurrently(
        spark,
        lambda: write_csv(clean_events, f"{output_dir}/disaster_events_clean"),
        lambda: write_csv(
            baseline,
            f"{output_dir}/historical_baseline",
            descending_order(VULNERABILITY_INDEX_COL),
        ),
        lambda: write_csv(
            scores,
            f"{output_dir}/vulnerability_scores",
            descending_order(VULNERABILITY_INDEX_COL),
        ),
    )
    return read_csv(spark, f"{output_dir}/vulnerability_scores", scores.schema)


def score_countries(
    events: DataFrame,
    states: DataFrame,
    output_dir: str,
    settings: Settings = ALL_COUNTRIES,
) -> DataFrame:
    """Score each country in `states` independently and write a Parquet table partitioned by country.

    If `settings.country` is set, only that partition is computed and overwritten. Returns the full table.
    """
    partition_cols = ["country"]
    selected_events = select_events(events, states, settings.historical_profile)
    baseline = score_vulnerability(
        compute_pair_baseline(selected_events, scope=partition_cols),
        settings.weights,
        partition_cols,
    )
    scores = baseline.select(*partition_cols, *SCORE_COLUMNS)
    if settings.country is None:
        scores.write.option("partitionOverwriteMode", "static").parquet(
            output_dir, mode="overwrite", partitionBy=partition_cols
        )
    else:
        overwrite_partitions(scores, output_dir, "country", [settings.country])
    return (
        events.sparkSession.read.schema(scores.schema)
        .parquet(output_dir)
        .select(scores.columns)
    )
