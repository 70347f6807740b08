-- uses: forecast_24h, usable_normals
WITH scored AS (
    SELECT state, fetched_at, unnest(['flood', 'extreme temperature', 'storm']) AS disaster_type,
        unnest([
            (total_rain_24h - normal_rain) / rain_range,
            (avg_temp - normal_temp) / temp_range,
            (avg_wind - normal_wind) / wind_range
        ]) AS excess
    FROM forecast_24h JOIN usable_normals USING (city)
), alerts AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY state, disaster_type ORDER BY fetched_at) AS gap
    FROM scored WHERE excess >= 0.5
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 12 HOURS)
            OVER (PARTITION BY state, disaster_type ORDER BY fetched_at) AS episode
    FROM alerts
)
SELECT state, disaster_type, min(fetched_at) AS first_alert_at, max(fetched_at) AS last_alert_at,
    count(*) AS alert_count, least(max(excess), 1) AS peak_severity
FROM numbered GROUP BY state, disaster_type, episode
