-- uses: total_risk_by_state, top_hazard_per_state, state_budget_summary, unstamped_high_priority_risks
SELECT state, total_state_risk,
    (SELECT string_agg(disaster_type, '|' ORDER BY disaster_type) FROM top_hazard_per_state t WHERE t.state = r.state)
        AS top_hazards,
    total_required_budget, avg_occurrence_probability,
    (SELECT count(*) FROM unstamped_high_priority_risks h WHERE h.state = b.state) AS high_priority_pairs
FROM total_risk_by_state r FULL JOIN state_budget_summary b USING (state)
