-- uses: dated_budgets
WITH settings AS (
    SELECT * FROM unnest([0.2, 0.4, 0.6]::DOUBLE[]) a(alpha), unnest([0.84, 1.28, 1.645]::DOUBLE[]) z(z_score),
        unnest(['calm', 'forecast', 'extreme']) w(weather)
), reserves AS (
    SELECT settings.*, state, risk_tier AS standard_tier,
        CASE weather
            WHEN 'calm' THEN 0 WHEN 'extreme' THEN (disaster_type != 'earthquake')::INT ELSE weather_severity
        END AS severity,
        if(poisson_prob * severity IS NULL, NULL, least(poisson_prob * (1 + alpha * severity), 0.98)) AS chance,
        chance * avg_damage * (0.95 + 0.85 * severity) * avg_events_per_year * (1 + z_score) AS reserve,
        chance * reserve AS raw
    FROM dated_budgets, settings WHERE isinf(run_date)
), scored AS (
    SELECT *,
        round_even((raw - min(raw) OVER run) / nullif(max(raw) OVER run - min(raw) OVER run, 0) * 1000, 0) / 10 AS score
    FROM reserves WINDOW run AS (PARTITION BY alpha, z_score, weather)
)
SELECT alpha, z_score, weather, coalesce(sum(reserve), 0) AS total_budget,
    count(*) FILTER (chance = 0.98) AS capped_pairs, count(*) FILTER (score > 40) AS high_priority_pairs,
    count(*) FILTER (standard_tier IS DISTINCT FROM CASE
        WHEN score > 70 THEN 'Critical' WHEN score > 40 THEN 'High'
        WHEN score > 15 THEN 'Medium' WHEN score >= 0 THEN 'Low'
    END) AS tier_changes
FROM settings LEFT JOIN scored USING (alpha, z_score, weather) GROUP BY ALL
