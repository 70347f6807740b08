"""Observed weather: daily aggregates, seasonal normals, and comparisons with forecasts and events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    month,
    to_date,
    try_divide,
)

from perilscope.config import PAIR_KEYS
from perilscope.functions.dates import start_date
from perilscope.functions.numbers import finite
from perilscope.operators.forecasts import SLOTS_PER_DAY, explode_slots
from perilscope.runtime import broadcast_if_small, materialize

OBSERVED_COLUMNS = ("temp_c", "rain_3h", "wind_speed")

# Maps each monthly normal to the daily column it averages.
_NORMAL_SOURCE_COLUMNS = {
    "rain": "total_rain_24h",
    "temp": "avg_temp",
    "wind": "avg_wind",
}


def _clean_city_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop readings without a city and replace non-finite values with null. Does not deduplicate."""
    finite_cols = (finite(col(name)).alias(name) for name in OBSERVED_COLUMNS)
    return readings.filter("city IS NOT NULL").select(
        "reading_id", "city", "observed_at", *extra_cols, *finite_cols
    )


def daily_city_weather(readings: DataFrame) -> DataFrame:
    """Aggregate readings per city and day, in the units of a 24-hour forecast.

    Rainfall is averaged across stations rather than summed. Duplicates share a station and date, so
    one shuffle covers both deduplication and the per-station aggregation. This also avoids sending
    all of a city's readings to a single task.
    """
    station_keys = "city", "obs_date", "station_id"
    dated_readings = _clean_city_readings(readings, "station_id").withColumn(
        "obs_date", to_date("observed_at")
    )
    aggs = (
        expr(f"{func}({name}) AS {func}_{name}")
        for name in OBSERVED_COLUMNS
        for func in ("sum", "count")
    )
    station_totals = (
        dated_readings.repartition(*station_keys)
        .distinct()
        .groupBy(*station_keys)
        .agg(expr("count(*) AS n"), *aggs)
    )
    means = {
        name: try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))
        for name in OBSERVED_COLUMNS
    }
    return station_totals.groupBy("city", "obs_date").agg(
        F.sum("n").alias("reading_count"),
        count("station_id").alias("station_count"),
        means["temp_c"].alias("avg_temp"),
        (means["rain_3h"] * SLOTS_PER_DAY).alias("total_rain_24h"),
        means["wind_speed"].alias("avg_wind"),
    )


def seasonal_normals(daily_weather: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's mean daily weather per calendar month, along with its peak monthly means."""
    normals = daily_weather.groupBy(
        "city", month("obs_date").alias("calendar_month")
    ).agg(
        count("*").alias("day_count"),
        *(
            avg(source_col).alias(f"normal_{name}")
            for name, source_col in _NORMAL_SOURCE_COLUMNS.items()
        ),
    )
    peaks = {
        f"peak_{name}": F.max(f"normal_{name}").over(Window.partitionBy("city"))
        for name in _NORMAL_SOURCE_COLUMNS
    }
    return (
        states.select("state", "city")
        .join(normals.withColumns(peaks), "city")
        .drop("city")
    )


def compare_forecasts(fetches: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the `forecast` and mean `observed` value for each forecast slot and `measure`.

    Slots that were already in the past at fetch time are excluded.
    """
    observed = materialize(
        _clean_city_readings(readings)
        .distinct()
        .groupBy("city", col("observed_at").alias("valid_at"))
        .agg(*(avg(name).alias(f"observed_{name}") for name in OBSERVED_COLUMNS))
    )
    stack_args = ", ".join(
        f"'{name}', {name}, observed_{name}" for name in OBSERVED_COLUMNS
    )
    return (
        explode_slots(fetches)
        .filter("valid_at >= fetched_at")
        .join(broadcast_if_small(observed), ["city", "valid_at"])
        .selectExpr(
            "city",
            "slot",
            "fetched_at",
            "valid_at",
            f"stack({len(OBSERVED_COLUMNS)}, {stack_args}) AS (measure, forecast, observed)",
        )
        .filter("forecast IS NOT NULL AND observed IS NOT NULL")
    )


def error_by_lead(comparisons: DataFrame) -> DataFrame:
    """Compute forecast error metrics per measure and lead time, in whole 3-hour periods."""
    lead_slot = expr("timestampdiff(HOUR, fetched_at, valid_at) DIV 3 AS lead_slot")
    return comparisons.groupBy("measure", lead_slot).agg(
        expr("count(*) AS comparison_count"),
        expr("avg(forecast) AS mean_forecast"),
        expr("avg(observed) AS mean_observed"),
        expr("avg(abs(forecast - observed)) AS mean_abs_error"),
        expr("sqrt(avg(pow(forecast - observed, 2))) AS root_mean_sq_error"),
    )


def join_pre_event_weather(
    selected_events: DataFrame,
    daily_weather: DataFrame,
    states: DataFrame,
    window_days: int = 3,
) -> DataFrame:
    """Join each event to its state capital's weather over the `window_days` days ending on its start date.

    Trailing windows are pre-aggregated by city and end date, so an equi-join replaces a range join.
    """
    trailing_weather = materialize(
        daily_weather.withColumn(
            "start_date",
            explode(expr(f"sequence(obs_date, obs_date + {window_days - 1})")),
        )
        .groupBy("city", "start_date")
        .agg(
            expr("int(count(*)) AS day_count"),
            F.sum("total_rain_24h").alias("rain_total"),
            F.max("avg_temp").alias("max_temp"),
            F.max("avg_wind").alias("max_wind"),
        )
        .join(states.select("state", "city"), "city")
        .drop("city")
    )
    # The weather archive spans far fewer years than the event log, so push a year filter down to the scan.
    min_year, max_year = trailing_weather.selectExpr(
        "year(min(start_date))", "year(max(start_date))"
    ).first()
    return (
        selected_events.filter(col("start_year").between(min_year, max_year))
        .select("event_id", *PAIR_KEYS, start_date().alias("start_date"))
        .join(broadcast_if_small(trailing_weather), ["state", "start_date"])
        .select(
            "event_id",
            *PAIR_KEYS,
            "start_date",
            "day_count",
            "rain_total",
            "max_temp",
            "max_wind",
        )
    )
