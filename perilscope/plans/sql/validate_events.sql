-- uses: parsed_log
WITH checked AS (
    SELECT event_id,
        list_count([country, disaster_group, disaster_type]) < 3 AS missing_label,
        regexp_full_match(coalesce(location, ''), '[\s\v\x85\p{Z}]*') AS missing_location,
        start_year IS NULL AS missing_year,
        list_count([start_year, start_month, start_day]) = 3 AND start_date IS NULL AS impossible_date,
        list_count([total_damage_000_us, total_deaths, total_affected]) > list_count([damage, deaths, affected])
            AS unreadable_measure,
        damage < 0 OR deaths < 0 OR affected < 0 AS negative_measure,
        count(*) OVER (PARTITION BY event_id) > 1 AS repeated_id
    FROM parsed_log
)
SELECT event_id, rule_name, count(*) AS row_count
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (event_id)) INTO NAME rule_name VALUE broken)
WHERE broken GROUP BY ALL
