-- uses: finite_readings
SELECT station_id, time_bucket(INTERVAL 6 HOURS, observed_at) - to_hours(6 * earlier) AS period_start,
    count(*) AS reading_count, round_even((sum(rain_3h::DECIMAL(18, 9)) * 100)::DOUBLE, 0) / 100 AS total_rain_24h
FROM finite_readings, range(4) starts(earlier)
WHERE rain_3h IS NOT NULL GROUP BY station_id, period_start HAVING total_rain_24h >= 40
