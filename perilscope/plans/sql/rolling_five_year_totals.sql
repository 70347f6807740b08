-- uses: historical_log
WITH years AS (
    SELECT state, disaster_type, unnest(generate_series(min(start_year), max(start_year)))::INT AS calendar_year
    FROM historical_log GROUP BY state, disaster_type
)
SELECT years.*, count(*) FILTER (start_year = calendar_year) AS events_in_year, count(start_year) AS events_5yr,
    coalesce(sum(filled_damage), 0) AS damage_5yr
FROM years LEFT JOIN historical_log e ON e.state = years.state AND e.disaster_type = years.disaster_type
    AND start_year BETWEEN calendar_year - 4 AND calendar_year
GROUP BY ALL
