-- uses: dated_state_weather
SELECT * EXCLUDE (run_date) FROM dated_state_weather WHERE isinf(run_date)
