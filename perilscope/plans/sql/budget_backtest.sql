-- uses: budget_log
WITH by_pair AS (
    SELECT test_year::INT AS test_year, state, disaster_type, start_year,
        coalesce(damage, median(damage) OVER (PARTITION BY test_year, state, disaster_type)) AS loss
    FROM budget_log JOIN range(2016, 2026) years(test_year) ON start_year < test_year
), filled AS (
    SELECT * REPLACE (coalesce(loss, median(loss) OVER (PARTITION BY test_year)) AS loss) FROM by_pair
), reserves AS (
    SELECT test_year, state, disaster_type,
        1 - exp(-count(*) / (max(start_year) - min(start_year) + 1)) AS poisson_prob,
        least(poisson_prob, 0.98) * 0.95 * median(loss) * count(*) / count(DISTINCT start_year) * 2.28
            AS recommended_budget
    FROM filled GROUP BY test_year, state, disaster_type
), outcomes AS (
    SELECT start_year AS test_year, state, disaster_type, count(*) AS events, sum(damage) AS loss
    FROM budget_log GROUP BY ALL
)
SELECT reserves.*, coalesce(events, 0) AS actual_events, coalesce(loss, 0) AS actual_damage,
    actual_damage <= recommended_budget AS covered
FROM reserves LEFT JOIN outcomes USING (test_year, state, disaster_type)
