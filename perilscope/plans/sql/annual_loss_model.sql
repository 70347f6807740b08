-- uses: dated_budgets
SELECT state, disaster_type, 0.5 * avg_damage AS loss_low, avg_damage AS loss_medium, 2.5 * avg_damage AS loss_high,
    expected_damage, average_annual_loss, risk_load_factor, recommended_budget
FROM dated_budgets WHERE isinf(run_date)
