-- uses: forecast_24h, usable_normals
-- Each state's weather at the end of every day of the archive, and at the end of time.
WITH run_dates AS (
    SELECT fetched_at::DATE AS run_date FROM forecast_payloads UNION SELECT DATE 'infinity'
), latest AS (
    SELECT run_date, s.*, fetch_id, status IS DISTINCT FROM 'ok' AS is_fallback, coalesce(avg_temp, 28) AS avg_temp,
        coalesce(total_rain_24h, 0) AS total_rain_24h, coalesce(avg_wind, 5) AS avg_wind
    FROM usable_normals s CROSS JOIN run_dates
    LEFT JOIN forecast_24h f ON f.city = s.city AND fetched_at::DATE <= run_date
    QUALIFY row_number() OVER (PARTITION BY state, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT run_date, state, fetch_id, is_fallback, avg_temp, total_rain_24h, avg_wind,
    if(rain_range > 0, least(greatest((total_rain_24h - normal_rain) / rain_range, 0), 1), NULL) AS rain_anomaly,
    if(temp_range > 0, least(greatest((avg_temp - normal_temp) / temp_range, 0), 1), NULL) AS temp_anomaly,
    if(wind_range > 0, least(greatest((avg_wind - normal_wind) / wind_range, 0), 1), NULL) AS wind_anomaly
FROM latest
