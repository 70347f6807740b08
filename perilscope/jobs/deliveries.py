"""Incrementally maintain exact vulnerability scores, reading each delivery (batch of events) once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from perilscope.config import DEFAULT_SETTINGS, MEASURE_COLS, PAIR_KEYS, Settings
from perilscope.operators.baseline import summarise_pairs
from perilscope.operators.imputation import (
    YEAR_COLUMN,
    compute_measure_stats,
    count_measure_values,
)
from perilscope.operators.selection import select_events
from perilscope.operators.vulnerability import SCORE_COLUMNS, score_vulnerability
from perilscope.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from perilscope.sources.versioned import VersionedTable

_VALUE_COUNTS_SCHEMA = build_schema(
    delivery=TEXT,
    state=TEXT,
    disaster_type=TEXT,
    measure=TEXT,
    value=DOUBLE,
    weight=LONG,
)


class IncrementalScores:
    """Maintains a `scores` table derived from an append-only table of value counts, `tally`.

    Medians cannot be merged, and a new event can change the values imputed for earlier events. The
    value counts are sufficient to recompute the scores, so each delivery only appends its own counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.tally = VersionedTable(spark, f"{folder}/tally", _VALUE_COUNTS_SCHEMA)
        self.scores = VersionedTable(spark, f"{folder}/scores", keys=PAIR_KEYS)
        self.states = states
        self.profile = settings.historical_profile
        self.weights = settings.weights

    def apply(self, delivery_id: str, events: DataFrame) -> None:
        """Ingest a delivery idempotently, skipping steps already committed for `delivery_id`."""
        if self.tally.read().filter(col("delivery") == delivery_id).isEmpty():
            value_counts = count_measure_values(
                select_events(events, self.states, self.profile),
                [*MEASURE_COLS, YEAR_COLUMN],
            )
            self.tally.append(
                value_counts.withColumn("delivery", lit(delivery_id)), delivery_id
            )
        if self.scores.version(delivery_id) is None:
            baseline = summarise_pairs(compute_measure_stats(self.tally.read()))
            self.scores.upsert(
                score_vulnerability(baseline, self.weights).select(*SCORE_COLUMNS),
                delivery_id,
            )
