WITH counts AS (
    SELECT column_name, text, count(text) AS n
    FROM (FROM disaster_events WHERE country = 'India')
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        country, disaster_group, disaster_type, disaster_subtype, location,
        total_deaths, total_affected, total_damage_000_us
    ))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS value_count, count(text) AS unique_count,
    first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count
FROM counts GROUP BY ALL
