"""Date and timestamp expressions that are independent of the session time zone and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, pmod, timestamp_add, try_subtract, when

# Unix epoch seconds covering the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def start_date() -> Column:
    """Build an event's start date from its year, month and day; null if invalid or outside years 1..9999."""
    days_in_month_sql = "day(last_day(make_date(start_year, start_month, 1)))"
    date_sql = f"IF(start_day BETWEEN 1 AND {days_in_month_sql}, make_date(start_year, start_month, start_day), NULL)"
    return expr(
        f"IF(start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12, {date_sql}, NULL)"
    )


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return try_subtract(year, pmod(year, 10))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds, rounded down, to a TIMESTAMP_NTZ in UTC; null outside years 1..9999."""
    whole_seconds = floor(when(seconds.between(*EPOCH_SECONDS_RANGE), seconds))
    return timestamp_add(
        "SECOND", whole_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
