-- uses: parsed_log
WITH named AS (
    SELECT country, location, list(state ORDER BY match_priority, state) AS states
    FROM (SELECT DISTINCT country, location, lower(location) AS text FROM disaster_events)
    JOIN listed_states USING (country)
    WHERE contains(text, lower(state))
    GROUP BY ALL
)
SELECT parsed_log.*, coalesce(named.states, []) AS states, named.states[1] AS state
FROM parsed_log LEFT JOIN named USING (country, location)
