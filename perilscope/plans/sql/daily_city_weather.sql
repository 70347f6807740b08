-- uses: finite_readings
SELECT city, observed_at::DATE AS obs_date, count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
    avg(temp_c) AS avg_temp, 8 * avg(rain_3h) AS total_rain_24h, avg(wind_speed) AS avg_wind
FROM finite_readings WHERE city IS NOT NULL GROUP BY ALL
