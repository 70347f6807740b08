-- uses: budget_log
WITH fences AS (
    SELECT state, disaster_type, quantile_cont(damage, 0.25) AS q1, quantile_cont(damage, 0.75) AS q3,
        q1 / pow(q3 / q1, 1.5) AS low_fence, q3 * pow(q3 / q1, 1.5) AS high_fence
    FROM budget_log WHERE damage > 0 GROUP BY state, disaster_type HAVING count(*) >= 10
)
SELECT event_id, state, disaster_type, damage AS total_damage_usd, low_fence, high_fence,
    if(damage < low_fence, 'low', 'high') AS side
FROM budget_log JOIN fences USING (state, disaster_type)
WHERE damage > 0 AND damage NOT BETWEEN low_fence AND high_fence
