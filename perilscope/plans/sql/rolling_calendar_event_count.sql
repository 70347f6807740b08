-- uses: historical_log
SELECT state, disaster_type, start_year, if(start_year IS NULL, NULL, count(*) OVER recent) AS rolling_5yr_events
FROM historical_log
WINDOW recent AS (PARTITION BY state, disaster_type ORDER BY start_year RANGE 4 PRECEDING)
