-- uses: forecast_comparisons
WITH points AS (
    SELECT *, valid_at >= DATE '2026-02-22' AS is_test FROM forecast_comparisons WHERE measure = 'temp_c' AND slot < 8
), fitted AS (
    SELECT city, count(*) AS train_count,
        regr_slope(observed, forecast) AS slope, regr_intercept(observed, forecast) AS intercept
    FROM points WHERE NOT is_test GROUP BY city HAVING count(*) >= 10 AND count(DISTINCT forecast) > 1
)
SELECT city, train_count, count(*) FILTER (is_test) AS test_count, slope, intercept,
    sqrt(avg(pow(forecast - observed, 2)) FILTER (is_test)) AS raw_rmse,
    sqrt(avg(pow(intercept + slope * forecast - observed, 2)) FILTER (is_test)) AS corrected_rmse
FROM fitted JOIN points USING (city) GROUP BY ALL
