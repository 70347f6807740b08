-- uses: total_risk_by_state
SELECT state, disaster_type, historical_vulnerability_index,
    round(historical_vulnerability_index / nullif(total_state_risk, 0) * 100, 2) AS percent_of_state_risk
FROM vulnerability_scores JOIN total_risk_by_state USING (state)
