-- uses: historical_baseline
SELECT row_number() OVER (ORDER BY avg_deaths DESC, state, disaster_type) AS position,
    state, disaster_type, avg_deaths, avg_affected
FROM historical_baseline
