-- uses: vulnerability_scores
SELECT * FROM vulnerability_scores
QUALIFY row_number() OVER (ORDER BY historical_vulnerability_index DESC, state, disaster_type) != 12
