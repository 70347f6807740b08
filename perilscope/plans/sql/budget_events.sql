-- uses: budget_log
SELECT event_id, state, disaster_type, start_year,
    filled_damage AS total_damage_usd, filled_deaths AS total_deaths, filled_affected AS total_affected
FROM budget_log
