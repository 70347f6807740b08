-- uses: budget_baseline, seasonal_normals, usable_normals
WITH reserves AS (
    SELECT state, calendar_month,
        (3 - list_count([n.normal_rain, n.normal_temp, n.normal_wind]))::INT AS fallback_count,
        CASE disaster_type
            WHEN 'flood' THEN (coalesce(n.normal_rain, 0) - s.normal_rain) / rain_range
            WHEN 'extreme temperature' THEN (coalesce(n.normal_temp, 28) - s.normal_temp) / temp_range
            WHEN 'storm' THEN (coalesce(n.normal_wind, 5) - s.normal_wind) / wind_range
            ELSE 0
        END AS excess,
        least(greatest(excess, 0), 1) AS severity,
        if(poisson_prob * excess IS NULL, NULL, least(poisson_prob * (1 + 0.4 * severity), 0.98)) AS chance,
        chance * avg_damage * (0.95 + 0.85 * severity) * avg_events_per_year * 2.28 AS reserve
    FROM budget_baseline JOIN usable_normals s USING (state)
    CROSS JOIN (SELECT range::INT AS calendar_month FROM range(1, 13))
    LEFT JOIN seasonal_normals n USING (state, calendar_month)
)
SELECT state, calendar_month, fallback_count,
    sum(reserve) AS total_required_budget, avg(chance) AS avg_occurrence_probability
FROM reserves GROUP BY ALL
