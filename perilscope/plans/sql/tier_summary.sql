-- uses: unstamped_budget
SELECT row_number() OVER (ORDER BY sum(recommended_budget) DESC, risk_tier) AS position, risk_tier,
    count(*) AS count, sum(recommended_budget) AS total_recommended_budget, avg(composite_prob) AS avg_composite_prob
FROM unstamped_budget WHERE risk_tier IS NOT NULL GROUP BY risk_tier
