-- uses: historical_log
SELECT state, disaster_type, start_year, count(*) AS events_in_year
FROM historical_log WHERE start_year IS NOT NULL GROUP BY ALL
