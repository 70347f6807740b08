-- uses: vulnerability_scores
SELECT state, disaster_type, historical_vulnerability_index, coalesce(arg_max(label, lowest), 'Low Risk') AS risks
FROM vulnerability_scores
LEFT JOIN (VALUES (40, 'Medium Risk'), (70, 'High Risk')) classes(lowest, label)
    ON historical_vulnerability_index >= lowest
GROUP BY ALL
