-- uses: historical_baseline
SELECT row_number() OVER (ORDER BY avg_damage DESC, state, disaster_type) AS position,
    state, disaster_type, avg_damage
FROM historical_baseline
