-- uses: budget_log
SELECT state, disaster_type, count(*) AS total_events,
    median(filled_damage) AS avg_damage, median(filled_deaths) AS avg_deaths, avg(filled_affected) AS avg_affected,
    min(start_year) AS first_year, max(start_year) AS last_year,
    count(start_year) / nullif(count(DISTINCT start_year), 0) AS avg_events_per_year,
    last_year::BIGINT - first_year + 1 AS years_observed,
    total_events / years_observed AS poisson_lambda,
    1 - exp(-poisson_lambda) AS poisson_prob
FROM budget_log GROUP BY state, disaster_type
