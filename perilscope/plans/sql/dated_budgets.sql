-- uses: budget_baseline, dated_state_weather
WITH reserves AS (
    SELECT *,
        replace(upper(disaster_type[1]) || disaster_type[2:], ' t', ' T') AS title,
        CASE disaster_type
            WHEN 'flood' THEN rain_anomaly WHEN 'extreme temperature' THEN temp_anomaly
            WHEN 'storm' THEN wind_anomaly ELSE 0
        END AS weather_severity,
        poisson_prob * (1 + 0.4 * weather_severity) AS raised,
        if(raised > 0.98, 0.98, raised) AS composite_prob,
        avg_damage * (0.95 + 0.85 * weather_severity) AS expected_damage,
        composite_prob * expected_damage * avg_events_per_year AS average_annual_loss,
        1 + 1.28::DOUBLE * (avg_damage != 0)::INT AS risk_load_factor,
        average_annual_loss * risk_load_factor AS recommended_budget,
        composite_prob * recommended_budget AS urgency
    FROM budget_baseline JOIN dated_state_weather USING (state)
), scaled AS (
    SELECT *, (urgency - min(urgency) OVER run) / nullif(max(urgency) OVER run - min(urgency) OVER run, 0) AS share
    FROM reserves WINDOW run AS (PARTITION BY run_date)
)
SELECT *, round_even(share * 1000, 0) / 10 AS priority_score,
    CASE
        WHEN priority_score > 70 THEN 'Critical' WHEN priority_score > 40 THEN 'High'
        WHEN priority_score > 15 THEN 'Medium' WHEN priority_score >= 0 THEN 'Low'
    END AS risk_tier
FROM scaled
