-- uses: historical_log
WITH figures AS (
    SELECT state, disaster_type, unnest(['total_damage_usd', 'total_deaths', 'total_affected']) AS measure,
        unnest([damage, deaths, affected]) AS known, unnest([filled_damage, filled_deaths, filled_affected]) AS filled
    FROM historical_log
)
SELECT state, disaster_type, measure, count(known) AS known_count,
    if(count(known) > 0, count(filled) - count(known), 0) AS filled_from_pair,
    if(count(known) = 0, count(filled), 0) AS filled_from_overall,
    max(filled) FILTER (known IS NULL) AS fill_value
FROM figures GROUP BY ALL
