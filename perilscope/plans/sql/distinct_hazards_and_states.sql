-- uses: historical_log
SELECT 'disaster_type' AS column_name, disaster_type AS value FROM disaster_events
WHERE country = 'India' AND disaster_group = 'Natural'
UNION
SELECT 'state', state FROM historical_log
