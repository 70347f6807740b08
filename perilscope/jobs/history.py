"""Budget history tables: daily snapshots and each pair's risk tier validity periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from perilscope.config import DEFAULT_SETTINGS, PAIR_KEYS, Settings
from perilscope.operators.budget import compute_budget_baseline
from perilscope.operators.history import (
    DAILY_BUDGETS_SCHEMA,
    TIER_PERIODS_SCHEMA,
    daily_budgets,
    daily_weather,
    collect_fetch_dates,
    build_tier_periods,
)
from perilscope.runtime import run_concurrently, materialize
from perilscope.sources import files
from perilscope.sources.partitions import overwrite_partitions
from perilscope.sources.versioned import VersionedTable


class BudgetHistory:
    """A Parquet table of daily budget snapshots, partitioned by `run_date`."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.path = path
        self.settings = settings

    def dates(self) -> list[date]:
        """Return the run dates of the existing partitions."""
        partitions = files.find(self.spark, self.path, "run_date=*")
        return [date.fromisoformat(path.rsplit("=", 1)[1]) for path in partitions]

    def rebuild(
        self,
        events: DataFrame,
        states: DataFrame,
        forecasts: DataFrame,
        run_dates: list[date],
    ) -> None:
        """Recompute the budget as of the end of each run date, overwriting only those partitions."""
        baseline, weather = run_concurrently(
            self.spark,
            lambda: compute_budget_baseline(
                events, states, self.settings.budget_profile
            ),
            lambda: materialize(
                daily_weather(states, forecasts, run_dates, self.settings.fallback)
            ),
        )
        overwrite_partitions(
            daily_budgets(baseline, weather, self.settings.model),
            self.path,
            "run_date",
            run_dates,
        )

    def backfill(
        self, events: DataFrame, states: DataFrame, forecasts: DataFrame
    ) -> list[date]:
        """Build the missing partitions for the dates in the forecast archive and return those dates."""
        if missing_dates := sorted(
            set(collect_fetch_dates(forecasts)) - set(self.dates())
        ):
            self.rebuild(events, states, forecasts, missing_dates)
        return missing_dates

    def read(self) -> DataFrame:
        """Read all stored budget snapshots."""
        paths = [self.path] if self.dates() else []
        return (
            self.spark.read.schema(DAILY_BUDGETS_SCHEMA)
            .parquet(*paths)
            .select(DAILY_BUDGETS_SCHEMA.names)
        )


class TierHistory:
    """A type 2 slowly changing dimension (SCD2) table that tracks each pair's risk tier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, TIER_PERIODS_SCHEMA, keys=(*PAIR_KEYS, "valid_from")
        )

    def merge(self, budgets: DataFrame, complete: bool = False) -> None:
        """Merge daily budgets for new, late-arriving or previously merged run dates.

        Each stored period records its run dates, so no other state is needed between merges. Only
        changed periods are written. If `complete` is set, run dates absent from `budgets` are dropped.
        """
        stored_periods = self.table.read()
        daily_tiers = budgets.select(
            *PAIR_KEYS, "risk_tier", "run_date", "recommended_budget"
        )
        if not complete:
            stored_daily_tiers = stored_periods.select(
                *PAIR_KEYS, "risk_tier", inline("runs")
            )
            daily_tiers = daily_tiers.unionByName(
                stored_daily_tiers.join(
                    daily_tiers.select("run_date").distinct(), "run_date", "left_anti"
                )
            )
        periods = materialize(build_tier_periods(daily_tiers))
        upserts = periods.subtract(stored_periods).withColumn("ended", lit(False))
        deletes = stored_periods.join(periods, self.table.keys, "left_anti").withColumn(
            "ended", lit(True)
        )
        self.table.upsert(
            upserts.unionByName(deletes), "days", delete_where=col("ended")
        )

    def read(self) -> DataFrame:
        """Read all periods. Each ends on the date the next one begins; the current period is open-ended."""
        return self.table.read().drop("runs")
