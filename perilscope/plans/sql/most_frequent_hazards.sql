-- uses: historical_baseline
SELECT row_number() OVER (ORDER BY avg_events_per_year DESC, state, disaster_type) AS position,
    state, disaster_type, avg_events_per_year
FROM historical_baseline
