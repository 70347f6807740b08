-- uses: yearly_pair_losses, annual_loss_model
SELECT state, disaster_type, recommended_budget, avg(loss) AS mean_annual_loss,
    quantile_cont(loss, 0.9) AS p90_annual_loss, count(*) FILTER (loss > recommended_budget) AS years_exceeded,
    avg((loss <= recommended_budget)::INT) AS coverage, max(greatest(loss - recommended_budget, 0)) AS worst_shortfall
FROM annual_loss_model JOIN yearly_pair_losses USING (state, disaster_type)
WHERE recommended_budget IS NOT NULL GROUP BY ALL
