-- uses: forecast_entries
-- Sums are taken in decimal and scaled to hundredths before dividing, which keeps ties exact.
WITH first_day AS (
    SELECT fetch_id, count(*)::INT AS slots_used,
        round_even((sum(temp_c::DECIMAL(18, 6)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_temp,
        round_even((sum(rain_3h::DECIMAL(18, 6)) * 100)::DOUBLE, 0) / 100 AS total_rain_24h,
        round_even((sum(wind_speed::DECIMAL(18, 6)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_wind
    FROM forecast_entries WHERE slot < 8
    GROUP BY fetch_id HAVING count(temp_c + rain_3h + wind_speed) = count(*)
)
SELECT DISTINCT fetch_id, city, fetched_at,
    CASE
        WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
        WHEN slots_used IS NULL THEN 'bad_payload'
        ELSE 'ok'
    END AS status,
    slots_used, avg_temp, total_rain_24h, avg_wind
FROM forecast_payloads LEFT JOIN first_day USING (fetch_id)
