-- uses: forecast_slots, finite_readings
WITH forecasts AS (
    UNPIVOT forecast_slots ON temp_c, rain_3h, wind_speed INTO NAME measure VALUE forecast
), readings AS (
    UNPIVOT finite_readings ON temp_c, rain_3h, wind_speed INTO NAME measure VALUE reading
)
SELECT * FROM forecasts
JOIN (SELECT city, observed_at AS valid_at, measure, avg(reading) AS observed FROM readings GROUP BY ALL)
    USING (city, valid_at, measure)
WHERE valid_at >= fetched_at
