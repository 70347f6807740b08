-- uses: parsed_log
WITH entered AS (
    SELECT array_to_string(
            [upper(part[1]) || part[2:] FOR part IN regexp_extract_all(hazard, '\p{L}+|\P{L}+')], ''
        ) AS disaster_type,
        start_year, year(entered_at) AS entry_year
    FROM parsed_log
    WHERE disaster_group = 'Natural' AND hazard IS NOT NULL AND entered_at IS NOT NULL AND start_year <= 2025
), factors AS (
    SELECT disaster_type, delay,
        count_if(entry_year <= start_year + delay + 1) / nullif(count_if(entry_year <= start_year + delay), 0) AS factor
    FROM (SELECT *, unnest(range(2025 - start_year)) AS delay FROM entered)
    GROUP BY ALL
), years AS (
    SELECT disaster_type, start_year,
        count(*) FILTER (entry_year <= 2025) AS entered_events, count(*) FILTER (entry_year > 2025) AS entered_later
    FROM entered
    GROUP BY ALL
)
SELECT *, entered_events * growth_factor AS projected_events
FROM (
    SELECT *, (
        SELECT coalesce(product(factor), 1) FROM factors
        WHERE factors.disaster_type = years.disaster_type AND delay >= 2025 - start_year
    ) AS growth_factor
    FROM years
)
