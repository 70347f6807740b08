-- Every entry of every fetch that was served a JSON object with a list. Only JSON numbers give values.
WITH lists AS (
    SELECT DISTINCT fetch_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.list[*]') END AS entries
    FROM forecast_payloads WHERE http_status < 400
), entries AS (
    SELECT fetch_id, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS slot FROM lists
)
SELECT fetch_id, slot,
    TRY_CAST(json_extract(entry, '$.dt')::VARCHAR AS DOUBLE) AS seconds,
    TRY_CAST(json_extract(entry, '$.main.temp')::VARCHAR AS DOUBLE) AS temp_c,
    TRY_CAST(json_extract(entry, '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
    TRY_CAST(coalesce(nullif(json_extract(entry, '$.rain.3h')::VARCHAR, 'null'), '0') AS DOUBLE) AS rain_3h
FROM entries
