-- uses: vulnerability_scores
SELECT row_number() OVER (ORDER BY historical_vulnerability_index, state, disaster_type) AS position,
    state, disaster_type, total_events, historical_vulnerability_index, risk_rank
FROM vulnerability_scores QUALIFY position <= 5
