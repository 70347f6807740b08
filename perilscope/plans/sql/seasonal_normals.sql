-- uses: daily_city_weather
SELECT state, month(obs_date)::INT AS calendar_month, count(*) AS day_count,
    avg(total_rain_24h) AS normal_rain, avg(avg_temp) AS normal_temp, avg(avg_wind) AS normal_wind,
    max(avg(total_rain_24h)) OVER own AS peak_rain,
    max(avg(avg_temp)) OVER own AS peak_temp,
    max(avg(avg_wind)) OVER own AS peak_wind
FROM listed_states JOIN daily_city_weather USING (city)
GROUP BY state, calendar_month WINDOW own AS (PARTITION BY state)
