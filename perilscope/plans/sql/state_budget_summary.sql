-- uses: unstamped_budget
SELECT state, sum(recommended_budget) AS total_required_budget, avg(composite_prob) AS avg_occurrence_probability
FROM unstamped_budget GROUP BY ALL
