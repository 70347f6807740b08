-- uses: forecast_24h
SELECT city, fetched_at::DATE AS fetch_date, count(*) AS fetch_count, count(*) FILTER (status = 'ok') AS ok_count,
    count(*) FILTER (status = 'http_error') AS http_error_count,
    count(*) FILTER (status = 'bad_payload') AS bad_payload_count,
    count(*) FILTER (slots_used < 8) AS short_count, max(fetched_at) FILTER (status = 'ok') AS last_ok_at
FROM forecast_24h GROUP BY ALL
