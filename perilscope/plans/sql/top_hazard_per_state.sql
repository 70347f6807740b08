-- uses: vulnerability_scores
SELECT state, disaster_type, historical_vulnerability_index, 1 AS hazard_rank
FROM vulnerability_scores
QUALIFY historical_vulnerability_index
    IS NOT DISTINCT FROM max(historical_vulnerability_index) OVER (PARTITION BY state)
