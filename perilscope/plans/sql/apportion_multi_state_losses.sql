-- uses: historical_log
SELECT state, disaster_type, count(*) AS events_named, sum(1 / len(states)) AS event_share,
    sum(filled_damage / len(states)) AS damage_share, sum(filled_deaths / len(states)) AS deaths_share,
    sum(filled_affected / len(states)) AS affected_share
FROM (SELECT * REPLACE (unnest(states) AS state) FROM historical_log) GROUP BY ALL
