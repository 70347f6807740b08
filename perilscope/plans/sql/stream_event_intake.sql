-- uses: cleaning_outcomes
SELECT event_id, outcome, if(outcome = 'kept', state, NULL) AS state,
    if(outcome = 'kept', hazard, NULL) AS disaster_type, start_year,
    damage AS total_damage_usd, deaths AS total_deaths, affected AS total_affected
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaning_outcomes WHERE profile = 'budget')
