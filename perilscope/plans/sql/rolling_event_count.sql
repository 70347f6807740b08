-- uses: historical_log
SELECT state, disaster_type, start_year, least(row_number() OVER in_order, 5) AS rolling_5yr_events
FROM historical_log
WINDOW in_order AS (PARTITION BY state, disaster_type ORDER BY start_year NULLS FIRST)
