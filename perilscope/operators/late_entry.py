"""Project the number of late-reported disasters per year using the chain-ladder method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    product,
    try_divide,
)

from perilscope.config import HISTORICAL_PROFILE
from perilscope.functions.text import normalize_label, title_case
from perilscope.runtime import materialize

CLOSING_YEAR = 2025


def project_late_entries(
    events: DataFrame, closing_year: int = CLOSING_YEAR
) -> DataFrame:
    """Count the events entered by `closing_year` and project the final count, per natural hazard and start year.

    The development factor for each reporting delay (in years) is estimated from the start years old
    enough to have reached it. A start year's `growth_factor` is the product of the factors for its
    remaining delays. Events entered after the closing year are only counted in `entered_later`.
    """
    eligible_events = events.filter(
        col("disaster_group") == HISTORICAL_PROFILE.group
    ).filter(
        f"disaster_type IS NOT NULL AND entered_at IS NOT NULL AND start_year <= {closing_year}"
    )
    delay = expr("greatest(year(entered_at) - bigint(start_year), 0) AS delay")
    counts = materialize(
        eligible_events.groupBy("disaster_type", "start_year", delay)
        .agg(count("*").alias("events"))
        .withColumn("disaster_type", title_case(normalize_label(col("disaster_type"))))
        .withColumn("age", closing_year - col("start_year").cast("long"))
    )
    yearly_counts = counts.groupBy("disaster_type", "start_year", "age").agg(
        expr("sum(IF(delay <= age, events, 0)) AS entered_events"),
        expr("sum(IF(delay > age, events, 0)) AS entered_later"),
    )
    grouped_by_delay = counts.filter("delay <= age").groupBy(
        "disaster_type", col("delay").alias("age")
    )
    development_periods = yearly_counts.join(
        grouped_by_delay.agg(F.sum("events").alias("arriving")),
        ["disaster_type", "age"],
        "full",
    )

    # An event counts toward the denominator of every development period after its delay, up to its start year's age.
    hazard_window = Window.partitionBy("disaster_type")
    earlier_window, later_window = (
        hazard_window.orderBy(ordering).rowsBetween(Window.unboundedPreceding, -1)
        for ordering in ("age", desc("age"))
    )
    denominator = F.sum(expr("zeroifnull(arriving) - zeroifnull(entered_events)")).over(
        earlier_window
    )
    return (
        development_periods.withColumn(
            "factor", 1 + try_divide("arriving", denominator)
        )
        .withColumn(
            "growth_factor", coalesce(product("factor").over(later_window), lit(1.0))
        )
        .filter("start_year IS NOT NULL")
        .drop("age", "arriving", "factor")
        .withColumn("projected_events", expr("entered_events * growth_factor"))
    )
