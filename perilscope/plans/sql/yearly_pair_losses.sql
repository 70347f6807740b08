-- uses: budget_log
-- The loss of every dated pair in every year of the log.
WITH years AS (
    SELECT unnest(generate_series(min(start_year), max(start_year)))::INT AS calendar_year FROM budget_log
)
SELECT state, disaster_type, calendar_year,
    coalesce(sum(filled_damage) FILTER (start_year = calendar_year), 0) AS loss
FROM budget_log, years WHERE start_year IS NOT NULL GROUP BY ALL
