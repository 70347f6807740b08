"""Streaming jobs for the forecast feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    to_date,
    window,
)

from perilscope.config import (
    DEFAULT_FALLBACK,
    DEFAULT_SETTINGS,
    PAIR_KEYS,
    FallbackWeather,
    Settings,
)
from perilscope.operators.budget import compute_budget_baseline, recommend_budget
from perilscope.operators.forecasts import (
    SLOTS_PER_DAY,
    latest_fetch_per_city,
    summarise_fetches,
)
from perilscope.operators.weather import (
    ANOMALIES,
    WEATHER_COLUMNS,
    severity_by_hazard,
    weather_from_summaries,
)
from perilscope.runtime import broadcast_if_small, run_concurrently
from perilscope.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FORECASTS_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from perilscope.sources.versioned import VersionedTable
from perilscope.streaming.base import StreamJob, cached, deduplicate_stream

STATE_WEATHER_SCHEMA = build_schema(
    state=TEXT,
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    is_fallback=BOOLEAN,
    **dict.fromkeys((*WEATHER_COLUMNS, *ANOMALIES), DOUBLE),
)
UNUSABLE_FETCHES_SCHEMA = build_schema(
    fetch_id=LONG, city=TEXT, fetched_at=TIMESTAMP, status=TEXT
)
FEED_HEALTH_SCHEMA = build_schema(
    city=TEXT,
    fetch_date=DATE,
    fetch_count=LONG,
    ok_count=LONG,
    http_error_count=LONG,
    bad_payload_count=LONG,
    short_count=LONG,
    last_ok_at=TIMESTAMP,
)
ALERT_EPISODES_SCHEMA = build_schema(
    state=TEXT,
    disaster_type=TEXT,
    first_alert_at=TIMESTAMP,
    last_alert_at=TIMESTAMP,
    alert_count=LONG,
    peak_severity=DOUBLE,
)


class _BaseWeatherJob(StreamJob):
    """Base class for jobs that track progress in a `weather` table, where each row records its source fetch."""

    source_schema = FORECASTS_SCHEMA
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        fallback: FallbackWeather,
    ) -> None:
        super().__init__(spark, folder)
        self.states = states
        self.fallback = fallback
        self.weather = VersionedTable(
            spark, f"{folder}/weather", STATE_WEATHER_SCHEMA, keys=("state",)
        )

    def prepare(self) -> None:
        if self.weather.last_label() is None:
            empty_summaries_df = summarise_fetches(
                self.spark.range(0).to(FORECASTS_SCHEMA)
            )
            self.weather.replace(
                weather_from_summaries(self.states, empty_summaries_df, self.fallback),
                "fallback",
            )

    def _advance_weather(self, latest_summaries_df: DataFrame, label: str) -> None:
        """Upsert weather for the states whose capital has a newer fetch than the stored one."""
        stored_df = self.weather.read().selectExpr(
            "state", "struct(fetched_at, fetch_id) AS held"
        )
        candidates_df = weather_from_summaries(
            self.states, latest_summaries_df, self.fallback
        ).join(stored_df, "state", "left")
        self.weather.upsert(
            candidates_df.filter("held IS NULL OR struct(fetched_at, fetch_id) > held"),
            label,
        )


class StateWeather(_BaseWeatherJob):
    """Maintain the latest forecast and anomalies for each state, and quarantine unusable fetches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        fallback: FallbackWeather = DEFAULT_FALLBACK,
    ) -> None:
        super().__init__(spark, folder, states, fallback)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", UNUSABLE_FETCHES_SCHEMA, keys=("fetch_id",)
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        with cached(summarise_fetches(batch)) as summaries_df:
            self.quarantine.upsert(
                summaries_df.filter("status != 'ok'").distinct(), label
            )
            self._advance_weather(latest_fetch_per_city(summaries_df), label)

    def result(self) -> DataFrame:
        return self.weather.read().drop("fetched_at")


class BudgetRefresh(_BaseWeatherJob):
    """Recompute the budget as forecasts arrive. The event log is read once to materialize `baseline`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        events: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, states, settings.fallback)
        self.events = events
        self.settings = settings
        self.baseline = VersionedTable(spark, f"{folder}/baseline")
        self.budget = VersionedTable(spark, f"{folder}/budget")

    def prepare(self) -> None:
        if self.budget.last_label() is None:
            run_concurrently(self.spark, super().prepare, self.refresh_baseline)
            self._replace_budget("fallback")

    def refresh_baseline(self) -> None:
        """Recompute and store the baseline from the event log. Takes effect from the next micro-batch."""
        self.baseline.replace(
            compute_budget_baseline(
                self.events, self.states, self.settings.budget_profile
            ),
            "log",
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        self._advance_weather(summarise_fetches(latest_fetch_per_city(batch)), label)
        self._replace_budget(label)

    def _replace_budget(self, label: str) -> None:
        self.budget.replace(
            recommend_budget(
                self.baseline.read(), self.weather.read(), self.settings.model
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.budget.read()


class FeedHealth(StreamJob):
    """Count successful and failed fetches per city and day, since failures trigger fallback weather."""

    source_schema = FORECASTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.health = VersionedTable(
            spark, f"{folder}/health", FEED_HEALTH_SCHEMA, keys=("city", "fetch_date")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                summarise_fetches(stream_df).drop(*WEATHER_COLUMNS), "fetch_id"
            )
            .groupBy("city", to_date("fetched_at").alias("fetch_date"))
            .agg(
                expr("count(*) AS fetch_count"),
                expr("count_if(status = 'ok') AS ok_count"),
                expr("count_if(status = 'http_error') AS http_error_count"),
                expr("count_if(status = 'bad_payload') AS bad_payload_count"),
                expr(f"count_if(slots_used < {SLOTS_PER_DAY}) AS short_count"),
                expr("max(IF(status = 'ok', fetched_at, NULL)) AS last_ok_at"),
            )
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        self.health.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.health.read()


class WeatherAlerts(StreamJob):
    """Sessionize severe forecasts at most `gap_hours` apart into episodes per state and hazard.

    Each micro-batch's alerts are merged with nearby stored episodes, so a late alert can bridge two
    episodes. Only the affected episodes are written.
    """

    source_schema = FORECASTS_SCHEMA
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        states: DataFrame,
        threshold: float = 0.5,
        gap_hours: int = 12,
    ) -> None:
        super().__init__(spark, folder)
        self.states = states
        self.threshold = threshold
        self.gap = f"{gap_hours} hours"
        self.episodes = VersionedTable(
            spark,
            f"{folder}/episodes",
            ALERT_EPISODES_SCHEMA,
            keys=(*PAIR_KEYS, "first_alert_at"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Unusable fetches have no weather values, so they have no severity and raise no alerts.
        forecasts_df = summarise_fetches(stream_df).join(
            broadcast_if_small(self.states), "city"
        )
        alerts_df = severity_by_hazard(forecasts_df).filter(
            col("severity") >= self.threshold
        )
        return deduplicate_stream(
            alerts_df.select("fetch_id", *PAIR_KEYS, "fetched_at", "severity"),
            "fetch_id",
            *PAIR_KEYS,
        )

    def publish(self, batch: DataFrame, label: str) -> None:
        # Pre-aggregate by tumbling window: alerts in a window as long as the gap always share an episode.
        intervals_df = batch.groupBy(*PAIR_KEYS, window("fetched_at", self.gap)).agg(
            F.min("fetched_at").alias("first_alert_at"),
            F.max("fetched_at").alias("last_alert_at"),
            count("*").alias("alert_count"),
            F.max("severity").alias("peak_severity"),
        )
        with cached(intervals_df.drop("window")) as intervals_df:
            if intervals_df.count() and self.episodes.last_label() != label:
                self.episodes.upsert(
                    self._touched_episodes(intervals_df),
                    label,
                    delete_where=~col("opens"),
                )

    def _touched_episodes(self, intervals_df: DataFrame) -> DataFrame:
        """Return the episodes that contain new intervals, plus the stored ones merged into them (`opens` is false)."""
        gap = expr(f"INTERVAL {self.gap}")
        bounds_df = intervals_df.groupBy(*PAIR_KEYS).agg(
            (F.min("first_alert_at") - gap).alias("earliest"),
            (F.max("last_alert_at") + gap).alias("latest"),
        )
        stored_df = self.episodes.read().join(bounds_df, list(PAIR_KEYS))
        nearby_df = stored_df.filter(
            "last_alert_at >= earliest AND first_alert_at <= latest"
        ).select(intervals_df.columns)

        ordered_window = Window.partitionBy(*PAIR_KEYS).orderBy(
            "first_alert_at", "is_new"
        )
        episode_cutoff = (
            F.max("last_alert_at").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + gap
        )
        episode_window = Window.partitionBy(*PAIR_KEYS, "episode")
        aggregations = {
            "last_alert_at": F.max,
            "alert_count": F.sum,
            "peak_severity": F.max,
        }
        return (
            intervals_df.withColumn("is_new", lit(True))
            .union(nearby_df.withColumn("is_new", lit(False)))
            .withColumn(
                "opens", coalesce(col("first_alert_at") > episode_cutoff, lit(True))
            )
            .withColumn("episode", count_if("opens").over(ordered_window))
            .withColumn("touched", bool_or("is_new").over(episode_window))
            .withColumns(
                {
                    name: agg_func(name).over(episode_window)
                    for name, agg_func in aggregations.items()
                }
            )
            .filter("touched AND (opens OR NOT is_new)")
        )

    def result(self) -> DataFrame:
        return self.episodes.read()
