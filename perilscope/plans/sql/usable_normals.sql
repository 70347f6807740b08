-- The listed states, with a null range wherever the range or its normal cannot give an anomaly.
SELECT * REPLACE (
    if(isfinite(normal_rain) AND isfinite(rain_range) AND rain_range > 0, rain_range, NULL) AS rain_range,
    if(isfinite(normal_temp) AND isfinite(temp_range) AND temp_range > 0, temp_range, NULL) AS temp_range,
    if(isfinite(normal_wind) AND isfinite(wind_range) AND wind_range > 0, wind_range, NULL) AS wind_range
)
FROM listed_states
