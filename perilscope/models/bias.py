"""Per-city linear bias correction for temperature forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from perilscope.operators.forecasts import SLOTS_PER_DAY


def fit_temperature_corrections(
    comparisons: DataFrame, test_start_date: date, min_comparisons: int = 10
) -> DataFrame:
    """Regress observed on forecast temperature before `test_start_date`, and evaluate from that date on.

    Only the first day of each forecast is used. The test error of any linear fit can be derived from
    the moments of the test set, so a single aggregation covers both training and evaluation.
    """
    train_filter = "FILTER (WHERE is_training)"
    test_filter = "FILTER (WHERE NOT is_training)"
    city_stats = (
        comparisons.filter(f"measure = 'temp_c' AND slot < {SLOTS_PER_DAY}")
        .withColumn("is_training", to_date("valid_at") < test_start_date.isoformat())
        .groupBy("city")
        .agg(
            expr(f"count(*) {train_filter} AS train_count"),
            expr(f"count(*) {test_filter} AS test_count"),
            expr(
                f"min(forecast) {train_filter} < max(forecast) {train_filter} AS varies"
            ),
            expr(f"regr_slope(observed, forecast) {train_filter} AS slope"),
            expr(f"regr_intercept(observed, forecast) {train_filter} AS intercept"),
            expr(f"sqrt(avg(pow(forecast - observed, 2)) {test_filter}) AS raw_rmse"),
            expr(f"avg(forecast) {test_filter} AS mean_forecast"),
            expr(f"avg(observed) {test_filter} AS mean_observed"),
            expr(f"var_pop(forecast) {test_filter} AS var_forecast"),
            expr(f"var_pop(observed) {test_filter} AS var_observed"),
            expr(f"covar_pop(forecast, observed) {test_filter} AS covariance"),
        )
    )
    bias_sql = "intercept + slope * mean_forecast - mean_observed"
    variance_sql = (
        "abs(var_observed - 2 * slope * covariance + slope * slope * var_forecast)"
    )
    return city_stats.filter(f"train_count >= {min_comparisons} AND varies").selectExpr(
        "city",
        "train_count",
        "test_count",
        "slope",
        "intercept",
        "raw_rmse",
        f"sqrt({variance_sql} + pow({bias_sql}, 2)) AS corrected_rmse",
    )
