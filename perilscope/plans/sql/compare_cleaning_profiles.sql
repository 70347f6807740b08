-- uses: filled_log
SELECT f.state, f.hazard AS disaster_type,
    count(*) FILTER (run = 'historical') AS vulnerability_count,
    count(*) FILTER (run = 'budget') AS budget_count,
    count(*) FILTER (len(states) > 1) AS multi_state_events,
    count(*) FILTER (raw.disaster_type NOT IN ('Flood', 'Storm', 'Extreme temperature', 'Earthquake'))
        AS relabelled_events,
    median(filled_damage) FILTER (run = 'historical') AS vulnerability_damage,
    median(filled_damage) FILTER (run = 'budget') AS budget_damage
FROM filled_log f JOIN parsed_log raw USING (row_no)
WHERE f.country = 'India' GROUP BY ALL
