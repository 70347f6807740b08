-- uses: country_baselines
SELECT country, state, disaster_type, total_events, avg_damage, avg_deaths, avg_affected, avg_events_per_year,
    historical_vulnerability_index, risk_rank
FROM country_baselines
