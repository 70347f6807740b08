-- uses: budget_log, daily_city_weather
SELECT event_id, state, disaster_type, start_date, count(*)::INT AS day_count,
    sum(total_rain_24h) AS rain_total, max(avg_temp) AS max_temp, max(avg_wind) AS max_wind
FROM budget_log JOIN listed_states USING (state) JOIN daily_city_weather USING (city)
WHERE obs_date BETWEEN start_date - 2 AND start_date
GROUP BY row_no, event_id, state, disaster_type, start_date
