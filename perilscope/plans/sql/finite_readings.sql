-- Each reading once, with null for values that are not finite.
SELECT DISTINCT * REPLACE (
    if(isfinite(temp_c), temp_c, NULL) AS temp_c,
    if(isfinite(rain_3h), rain_3h, NULL) AS rain_3h,
    if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed
)
FROM weather_readings
