-- uses: filled_log
WITH pairs AS (
    SELECT country, state, disaster_type, count(*) AS total_events,
        median(filled_damage) AS avg_damage, median(filled_damage) AS median_damage,
        median(filled_deaths) AS avg_deaths, avg(filled_affected) AS avg_affected,
        count(start_year) / nullif(count(DISTINCT start_year), 0) AS avg_events_per_year
    FROM filled_log WHERE run = 'historical' GROUP BY ALL
), extremes AS (
    SELECT country,
        min(avg_damage) AS low_damage, max(avg_damage) - min(avg_damage) AS damage_range,
        min(avg_deaths) AS low_deaths, max(avg_deaths) - min(avg_deaths) AS deaths_range,
        min(avg_affected) AS low_affected, max(avg_affected) - min(avg_affected) AS affected_range,
        min(avg_events_per_year) AS low_rate, max(avg_events_per_year) - min(avg_events_per_year) AS rate_range
    FROM pairs GROUP BY ALL
), scored AS (
    SELECT pairs.*,
        if(damage_range = 0, 0, (avg_damage - low_damage) / damage_range) AS damage_score,
        if(deaths_range = 0, 0, (avg_deaths - low_deaths) / deaths_range) AS deaths_score,
        if(affected_range = 0, 0, (avg_affected - low_affected) / affected_range) AS affected_score,
        if(rate_range = 0, 0, (avg_events_per_year - low_rate) / rate_range) AS frequency_score,
        damage_score AS financial_vulnerability,
        0.5 * deaths_score + 0.5 * affected_score AS human_vulnerability,
        0.6 * financial_vulnerability + 0.4 * human_vulnerability AS base_vulnerability,
        base_vulnerability * frequency_score * 100 AS historical_vulnerability_index
    FROM pairs JOIN extremes USING (country)
)
SELECT *,
    CASE WHEN historical_vulnerability_index IS NOT NULL THEN
        dense_rank() OVER (PARTITION BY country ORDER BY historical_vulnerability_index DESC)
    END::DOUBLE AS risk_rank
FROM scored
