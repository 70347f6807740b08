-- uses: forecast_comparisons
SELECT measure, (epoch_us(valid_at) - epoch_us(fetched_at)) // 10800000000 AS lead_slot, count(*) AS comparison_count,
    avg(forecast) AS mean_forecast, avg(observed) AS mean_observed, avg(abs(forecast - observed)) AS mean_abs_error,
    sqrt(avg(pow(forecast - observed, 2))) AS root_mean_sq_error
FROM forecast_comparisons GROUP BY ALL
