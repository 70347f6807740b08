-- uses: vulnerability_scores
SELECT row_number() OVER (ORDER BY total_state_risk DESC, state) AS position, *
FROM (SELECT state, sum(historical_vulnerability_index) AS total_state_risk FROM vulnerability_scores GROUP BY ALL)
