-- uses: daily_budget_backfill
WITH days AS (
    SELECT *,
        row_number() OVER (PARTITION BY state, disaster_type ORDER BY run_date)
        - row_number() OVER (PARTITION BY state, disaster_type, risk_tier ORDER BY run_date) AS series
    FROM daily_budget_backfill
)
SELECT state, disaster_type, min(run_date) AS valid_from, lead(min(run_date)) OVER in_order AS valid_to,
    risk_tier, lag(risk_tier) OVER in_order AS previous_tier,
    count(*) AS run_count, max(recommended_budget) AS peak_budget
FROM days GROUP BY state, disaster_type, risk_tier, series
WINDOW in_order AS (PARTITION BY state, disaster_type ORDER BY min(run_date))
