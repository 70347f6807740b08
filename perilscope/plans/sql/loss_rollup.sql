-- uses: historical_log
SELECT grouping(state, disaster_type, decade)::INT AS rolled_up, state, disaster_type, decade, count(*) AS event_count,
    sum(filled_damage) AS total_damage_usd, sum(filled_deaths) AS total_deaths,
    sum(filled_affected) AS total_affected, max(filled_damage) AS worst_damage
FROM (SELECT *, (floor(start_year / 10) * 10)::INT AS decade FROM historical_log)
GROUP BY CUBE (state, disaster_type, decade) HAVING count(*) > 0
