-- Every raw event with a row number, its measures as numbers, its lenient label and its start date.
WITH readable AS (
    SELECT text, TRY_CAST(regexp_replace(text, '[\s\v]', '', 'g') AS DOUBLE) AS number
    FROM (SELECT DISTINCT unnest([total_damage_000_us, total_deaths, total_affected]) AS text FROM disaster_events)
    WHERE regexp_full_match(text, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
        AND isfinite(number)
)
SELECT row_number() OVER () AS row_no, e.*,
    damage.number AS damage, deaths.number AS deaths, affected.number AS affected,
    lower(regexp_replace(disaster_type, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS hazard,
    CASE WHEN start_year BETWEEN 1 AND 9999 THEN TRY(make_date(start_year, start_month, start_day)) END AS start_date
FROM disaster_events e
LEFT JOIN readable damage ON damage.text = total_damage_000_us
LEFT JOIN readable deaths ON deaths.text = total_deaths
LEFT JOIN readable affected ON affected.text = total_affected
