"""Streaming jobs for the event log and its revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, struct, when

from perilscope.config import (
    BUDGET_PROFILE,
    MEASURE_COLS,
    PAIR_KEYS,
    RAW_DAMAGE_COL,
    CleaningProfile,
)
from perilscope.functions.numbers import parse_number
from perilscope.operators.baseline import compute_occurrence_rates, with_poisson_rate
from perilscope.operators.selection import (
    KEPT,
    cleaning_outcome,
    hazard_label,
    parse_measures,
    select_events,
    tag_states,
)
from perilscope.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    EVENTS_SCHEMA,
    INT,
    LONG,
    REQUIRED_EVENT_COLUMNS,
    REVISIONS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from perilscope.sources.versioned import VersionedTable
from perilscope.streaming.base import StreamJob, cached, deduplicate_stream

ROUTED_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    outcome=TEXT,
    state=TEXT,
    disaster_type=TEXT,
    start_year=INT,
    **dict.fromkeys(MEASURE_COLS, DOUBLE),
)
OCCURRENCE_RATES_SCHEMA = build_schema(
    state=TEXT,
    disaster_type=TEXT,
    total_events=LONG,
    first_year=INT,
    last_year=INT,
    poisson_lambda=DOUBLE,
    poisson_prob=DOUBLE,
)
REVISION_STATUS_SCHEMA = build_schema(
    event_id=LONG,
    revision_id=LONG,
    revised_at=TIMESTAMP,
    is_deleted=BOOLEAN,
    revision_count=LONG,
    first_damage=DOUBLE,
    current_damage=DOUBLE,
)


class EventIntake(StreamJob):
    """Drop exact duplicate events, tag and parse the rest, and route them by cleaning outcome."""

    source_schema = EVENTS_SCHEMA
    required_columns = REQUIRED_EVENT_COLUMNS
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        profile: CleaningProfile = BUDGET_PROFILE,
    ) -> None:
        super().__init__(spark, folder)
        self.states = states
        self.profile = profile
        self.accepted = VersionedTable(
            spark, f"{folder}/accepted", ROUTED_EVENTS_SCHEMA
        )
        self.rejected = VersionedTable(
            spark, f"{folder}/rejected", ROUTED_EVENTS_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # The state store holds each row's id and a 128-bit digest instead of the full row. xxhash64
        # skips nulls, so a null flag is hashed along with each column.
        hash_inputs = ", ".join(
            f"{name}, {name} IS NULL" for name in EVENTS_SCHEMA.names
        )
        digest_exprs = (
            f"xxhash64({seed}, {hash_inputs}) AS digest_{seed}" for seed in (1, 2)
        )
        hashed_df = stream_df.selectExpr(
            "event_id", *REQUIRED_EVENT_COLUMNS, *digest_exprs
        )
        return deduplicate_stream(hashed_df, "event_id", "digest_1", "digest_2")

    def publish(self, batch: DataFrame, label: str) -> None:
        # Tagging against a long list of states needs a join that is only supported on a static DataFrame.
        is_accepted = col("outcome") == KEPT
        with cached(batch):
            routed_df = (
                parse_measures(tag_states(batch, self.states))
                .withColumn("outcome", cleaning_outcome(self.profile))
                .withColumn("state", when(is_accepted, get("matched_states", 0)))
                .withColumn(
                    "disaster_type", when(is_accepted, hazard_label(self.profile))
                )
                .select(ROUTED_EVENTS_SCHEMA.names)
            )
            with cached(routed_df):
                self.accepted.append(routed_df.filter(is_accepted), label)
                self.rejected.append(routed_df.filter(~is_accepted), label)

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.rejected.read())


class OccurrenceRates(StreamJob):
    """Maintain the event rate and annual probability for each (state, hazard) pair.

    The job has no streaming state beyond the `rates` table.
    """

    source_schema = EVENTS_SCHEMA
    required_columns = REQUIRED_EVENT_COLUMNS
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        profile: CleaningProfile = BUDGET_PROFILE,
    ) -> None:
        super().__init__(spark, folder)
        self.states = states
        self.profile = profile
        self.rates = VersionedTable(
            spark, f"{folder}/rates", OCCURRENCE_RATES_SCHEMA, keys=PAIR_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*REQUIRED_EVENT_COLUMNS)

    def publish(self, batch: DataFrame, label: str) -> None:
        if self.rates.last_label() == label:
            return
        existing_rates_df = self.rates.read().select(
            *PAIR_KEYS, struct("*").alias("earlier")
        )
        batch_rates_df = compute_occurrence_rates(
            select_events(batch, self.states, self.profile)
        )
        merged_df = batch_rates_df.join(
            existing_rates_df, list(PAIR_KEYS), "left"
        ).selectExpr(
            *PAIR_KEYS,
            "total_events + coalesce(earlier.total_events, 0) AS total_events",
            "least(first_year, earlier.first_year) AS first_year",
            "greatest(last_year, earlier.last_year) AS last_year",
        )
        self.rates.upsert(with_poisson_rate(merged_df), label)

    def result(self) -> DataFrame:
        return self.rates.read()


class RevisionStatus(StreamJob):
    """Track the latest revision of each revised event, with its first and current damage estimates."""

    source_schema = REVISIONS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.status = VersionedTable(
            spark, f"{folder}/status", REVISION_STATUS_SCHEMA, keys=("event_id",)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_deleted = col("change_kind") == "delete"
        revisions_df = stream_df.select(
            "event_id",
            "revised_at",
            "revision_id",
            is_deleted.alias("is_deleted"),
            when(~is_deleted, parse_number(col(RAW_DAMAGE_COL))).alias("damage"),
        )
        sort_key = struct("revised_at", "revision_id", "is_deleted", "damage")
        return (
            deduplicate_stream(revisions_df, "revision_id")
            .groupBy("event_id")
            .agg(
                count("*").alias("revision_count"),
                F.min(sort_key).alias("first"),
                F.max(sort_key).alias("last"),
            )
            .selectExpr(
                "*",
                "last.*",
                "first.damage AS first_damage",
                "last.damage AS current_damage",
            )
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        self.status.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.status.read()
