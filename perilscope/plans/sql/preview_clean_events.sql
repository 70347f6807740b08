-- uses: clean_events
SELECT
    row_number() OVER (
        ORDER BY event_id, state, disaster_type, start_year, total_damage_usd, total_deaths, total_affected
    ) AS position,
    event_id, state, disaster_type, start_year, total_damage_usd, total_deaths, total_affected
FROM clean_events
QUALIFY position <= 5
