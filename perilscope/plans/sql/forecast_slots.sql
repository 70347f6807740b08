-- uses: forecast_24h
SELECT fetch_id, slot, city, fetched_at, make_timestamp(floor(seconds)::BIGINT * 1000000) AS valid_at,
    temp_c, coalesce(rain_3h, 0) AS rain_3h, wind_speed
FROM forecast_24h JOIN forecast_entries USING (fetch_id) WHERE status = 'ok'
