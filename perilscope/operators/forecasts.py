"""Validate landed forecast responses, and explode them into time slots or aggregate them to daily weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from perilscope.functions.building import with_pushdown_barrier
from perilscope.functions.dates import from_epoch_seconds
from perilscope.functions.payloads import parse_payload, extract_payload_entries
from perilscope.operators.ranking import latest_per_key
from perilscope.runtime import broadcast_if_small, stage
from perilscope.sources.schemas import FORECASTS_SCHEMA

SLOTS_PER_DAY = 8
FETCH_COLUMNS = ("fetch_id", "city", "fetched_at")

# Up to this many fetch IDs go into an IN filter, so predicate pushdown can skip most payloads.
MAX_LISTED_FETCHES = 20_000

_STATUS_SQL = f"""
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN size(slots) > 0 AND forall(
            slice(slots, 1, {SLOTS_PER_DAY}),
            slot -> slot.temp_c + slot.wind_speed + slot.rain_3h IS NOT NULL
        ) THEN 'ok'
        ELSE 'bad_payload'
    END
"""


def _parse_payloads(fetches: DataFrame) -> DataFrame:
    """Parse each fetch into a `status` and its `slots`, which are null unless the status is `ok`."""
    return (
        fetches.withColumn("parsed", when(expr("http_status < 400"), parse_payload()))
        .select(*FETCH_COLUMNS, "http_status", extract_payload_entries().alias("slots"))
        .withColumn("slots", with_pushdown_barrier(col("slots")))
        .selectExpr(*FETCH_COLUMNS, f"{_STATUS_SQL} AS status", "slots")
        .withColumn("slots", expr("IF(status = 'ok', slots, NULL)"))
    )


def _rounded_sum_sql(field: str, divisor: str = "1") -> str:
    """Return SQL for a field's sum over `slots`, divided by `divisor` and rounded half-even to two places.

    Decimal arithmetic keeps rounding ties exact. Values that overflow it fall back to doubles,
    which have no fractional part at that size.
    """
    decimal_sum = (
        f"aggregate(slots.{field}, CAST(0 AS decimal(36, 18)), "
        "(total, value) -> CAST(total + try_cast(value AS decimal(35, 18)) AS decimal(36, 18)))"
    )
    double_sum = f"aggregate(slots.{field}, 0D, (total, value) -> total + value)"
    return f"coalesce(double(bround({decimal_sum} / {divisor}, 2)), {double_sum} / {divisor})"


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Drop duplicate fetches. Duplicate IDs are found first, so only their payloads are shuffled."""
    fetches = fetches.select(FORECASTS_SCHEMA.names)
    duplicate_ids = broadcast_if_small(
        stage(fetches.groupBy("fetch_id").count().filter("count > 1").drop("count"))
    )
    duplicates = fetches.join(duplicate_ids, "fetch_id", "left_semi")
    return fetches.join(duplicate_ids, "fetch_id", "left_anti").union(
        duplicates.distinct()
    )


def summarise_fetches(fetches: DataFrame) -> DataFrame:
    """Summarise each row of a batch or stream as its `status` and the weather of its first day.

    Uses the first eight entries by position; shorter forecasts are not extrapolated. The weather
    columns are null unless the status is `ok`. Duplicate fetches produce identical rows, which are
    cheap to deduplicate downstream.
    """
    first_day = _parse_payloads(fetches).withColumn(
        "slots", F.slice("slots", 1, SLOTS_PER_DAY)
    )
    return first_day.selectExpr(
        *FETCH_COLUMNS,
        "status",
        "array_size(slots) AS slots_used",
        f"{_rounded_sum_sql('temp_c', 'array_size(slots)')} AS avg_temp",
        f"{_rounded_sum_sql('rain_3h')} AS total_rain_24h",
        f"{_rounded_sum_sql('wind_speed', 'array_size(slots)')} AS avg_wind",
    )


def explode_slots(fetches: DataFrame) -> DataFrame:
    """Return one typed row per forecast entry of every distinct, valid fetch."""
    return (
        _parse_payloads(deduplicate_fetches(fetches))
        .selectExpr(*FETCH_COLUMNS, "posexplode(slots) AS (slot, entry)")
        .select(
            "fetch_id",
            "slot",
            "city",
            "fetched_at",
            from_epoch_seconds(col("entry.dt")).alias("valid_at"),
            "entry.temp_c",
            expr("coalesce(entry.rain_3h, 0) AS rain_3h"),
            "entry.wind_speed",
        )
    )


def latest_fetch_per_city(fetches: DataFrame) -> DataFrame:
    """Return the latest raw or summarised fetch for each city."""
    return latest_per_key(fetches, "city", ["fetched_at", "fetch_id"])


def latest_forecasts(
    fetches: DataFrame, states: DataFrame, per: Sequence[Column] = ()
) -> DataFrame:
    """Summarise the latest fetch for each capital, optionally also grouped by the `per` columns.

    The latest fetch IDs are selected without reading payloads, and only their payloads are parsed.
    """
    latest_ids = (
        fetches.groupBy("city", *per)
        .agg(expr("max(struct(fetched_at, fetch_id)).fetch_id AS fetch_id"))
        .join(states, "city", "left_semi")
        .select("fetch_id")
    )
    id_literals = [
        str(row.fetch_id) for row in latest_ids.limit(MAX_LISTED_FETCHES + 1).collect()
    ]
    if len(id_literals) > MAX_LISTED_FETCHES:
        latest_fetches = fetches.join(latest_ids, "fetch_id", "left_semi")
    else:
        latest_fetches = fetches.filter(
            f"fetch_id IN ({', '.join(id_literals)})" if id_literals else "false"
        )
    return summarise_fetches(latest_fetches).distinct()
