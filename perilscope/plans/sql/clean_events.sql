-- uses: historical_log
SELECT event_id, country, disaster_group, disaster_type, disaster_subtype, location,
    start_year, start_month, start_day, magnitude,
    filled_deaths AS total_deaths, filled_affected AS total_affected, filled_damage AS total_damage_usd,
    entered_at, state
FROM historical_log
