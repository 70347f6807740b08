-- uses: dated_budgets
-- The budget without the time of its run.
SELECT row_number() OVER (ORDER BY recommended_budget DESC, state, title) AS position,
    state, title AS disaster_type, poisson_prob, weather_severity, composite_prob,
    average_annual_loss, recommended_budget, priority_score, risk_tier
FROM dated_budgets WHERE isinf(run_date)
