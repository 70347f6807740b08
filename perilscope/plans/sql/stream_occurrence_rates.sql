-- uses: budget_baseline
SELECT state, disaster_type, total_events, first_year, last_year, poisson_lambda, poisson_prob FROM budget_baseline
