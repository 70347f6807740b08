-- uses: tagged_log
-- The kept events of each run and country, with the gaps in their measures filled in two steps.
WITH kept AS (
    SELECT 'historical' AS run, * FROM tagged_log
    WHERE disaster_group = 'Natural' AND len(states) > 0
        AND disaster_type IN ('Flood', 'Storm', 'Extreme temperature', 'Earthquake')
    UNION ALL
    SELECT 'budget' AS run, * REPLACE (hazard AS disaster_type) FROM tagged_log
    WHERE disaster_group = 'Natural' AND len(states) = 1
        AND hazard IN ('flood', 'storm', 'extreme temperature', 'earthquake')
), by_pair AS (
    SELECT *,
        coalesce(damage, median(damage) OVER pair) AS filled_damage,
        coalesce(deaths, median(deaths) OVER pair) AS filled_deaths,
        coalesce(affected, median(affected) OVER pair) AS filled_affected
    FROM kept
    WINDOW pair AS (PARTITION BY run, state, disaster_type)
)
SELECT * REPLACE (
    coalesce(filled_damage, median(filled_damage) OVER everyone) AS filled_damage,
    coalesce(filled_deaths, median(filled_deaths) OVER everyone) AS filled_deaths,
    coalesce(filled_affected, median(filled_affected) OVER everyone) AS filled_affected
)
FROM by_pair
WINDOW everyone AS (PARTITION BY run, country)
