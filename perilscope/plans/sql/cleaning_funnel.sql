-- uses: cleaning_outcomes
SELECT profile, outcome, count(*) AS event_count, coalesce(sum(damage), 0) AS known_damage
FROM cleaning_outcomes GROUP BY ALL
