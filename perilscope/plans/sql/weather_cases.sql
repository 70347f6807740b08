-- uses: budget_baseline, daily_city_weather, usable_normals
-- Each pair on each observed day that the log covers, with that day's severity and events.
SELECT b.disaster_type, poisson_lambda,
    CASE b.disaster_type
        WHEN 'flood' THEN (total_rain_24h - normal_rain) / rain_range
        WHEN 'extreme temperature' THEN (avg_temp - normal_temp) / temp_range
        WHEN 'storm' THEN (avg_wind - normal_wind) / wind_range
    END AS excess,
    least(greatest(excess, 0), 1) AS severity,
    (
        SELECT count(*) FROM budget_log e
        WHERE e.state = b.state AND e.disaster_type = b.disaster_type AND start_date = obs_date
    ) AS events
FROM budget_baseline b JOIN usable_normals USING (state) JOIN daily_city_weather USING (city)
WHERE excess IS NOT NULL AND poisson_lambda IS NOT NULL AND year(obs_date) <= (SELECT max(start_year) FROM budget_log)
