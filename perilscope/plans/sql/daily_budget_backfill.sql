-- uses: dated_budgets
SELECT run_date, state, title AS disaster_type, weather_severity, composite_prob, recommended_budget,
    priority_score, risk_tier
FROM dated_budgets WHERE isfinite(run_date)
