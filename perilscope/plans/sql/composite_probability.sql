-- uses: dated_budgets
SELECT state, disaster_type, poisson_prob, weather_severity, composite_prob FROM dated_budgets WHERE isinf(run_date)
