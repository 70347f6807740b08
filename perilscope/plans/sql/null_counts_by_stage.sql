-- uses: clean_events
WITH natural_events AS (
    SELECT * REPLACE (nullif(magnitude, 'NaN') AS magnitude) FROM disaster_events
    WHERE country = 'India' AND disaster_group = 'Natural'
), counts AS (
    SELECT 'natural' AS stage, count(*) AS total_rows, count(COLUMNS(*)) FROM natural_events
    UNION ALL BY NAME
    SELECT 'hazards' AS stage, count(*) AS total_rows, count(COLUMNS(*)) FROM natural_events
    WHERE disaster_type IN ('Flood', 'Storm', 'Extreme temperature', 'Earthquake')
    UNION ALL BY NAME
    SELECT 'clean' AS stage, count(*) AS total_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(magnitude, 'NaN') AS magnitude) FROM clean_events)
)
SELECT stage, column_name, total_rows - present AS null_count, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, total_rows)) INTO NAME column_name VALUE present)
