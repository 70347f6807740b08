-- uses: tagged_log
-- Every event under each profile, with the first test that it fails.
SELECT *,
    CASE
        WHEN country IS DISTINCT FROM 'India' THEN 'other_country'
        WHEN disaster_group IS DISTINCT FROM 'Natural' THEN 'not_natural'
        WHEN if(
            profile = 'budget',
            hazard IN ('flood', 'storm', 'extreme temperature', 'earthquake'),
            disaster_type IN ('Flood', 'Storm', 'Extreme temperature', 'Earthquake')
        ) IS NOT TRUE THEN 'other_hazard'
        WHEN len(states) = 0 THEN 'no_state'
        WHEN len(states) > 1 AND profile = 'budget' THEN 'several_states'
        ELSE 'kept'
    END AS outcome
FROM tagged_log, unnest(['vulnerability', 'budget']) profiles(profile)
