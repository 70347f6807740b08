-- uses: budget_backtest
SELECT least(floor(poisson_prob * 10), 9)::INT AS prob_bin, count(*) AS forecast_count, avg(poisson_prob) AS mean_prob,
    avg(sign(actual_events)) AS observed_rate, avg(pow(poisson_prob - sign(actual_events), 2)) AS brier_score
FROM budget_backtest GROUP BY ALL
