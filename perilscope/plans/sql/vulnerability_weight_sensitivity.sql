-- uses: historical_baseline
WITH varied AS (
    SELECT state, disaster_type, f, d,
        (f * damage_score + (1 - f) * (d * deaths_score + (1 - d) * affected_score)) * frequency_score * 100 AS score
    FROM historical_baseline, unnest([0.2, 0.4, 0.6, 0.8]::DOUBLE[]) a(f), unnest([0.25, 0.5, 0.75]::DOUBLE[]) b(d)
    WHERE historical_vulnerability_index IS NOT NULL
)
SELECT state, disaster_type, min(score) AS min_index, max(score) AS max_index,
    min(place)::INT AS best_rank, max(place)::INT AS worst_rank, count_if(place <= 10)::INT AS top_ten_settings
FROM (SELECT *, dense_rank() OVER (PARTITION BY f, d ORDER BY score DESC) AS place FROM varied)
GROUP BY ALL
