-- uses: parsed_log
WITH figures AS (
    SELECT
        unnest([
            'start_year', 'start_month', 'start_day', 'magnitude', 'total_damage_usd', 'total_deaths', 'total_affected'
        ]) AS column_name,
        unnest([
            start_year, start_month, start_day, if(isfinite(magnitude), magnitude, NULL), damage, deaths, affected
        ]) AS x
    FROM parsed_log WHERE country = 'India'
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM figures GROUP BY ALL
