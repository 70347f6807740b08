-- uses: tagged_log
WITH unmatched AS (
    SELECT event_id, country, lower(location) AS text FROM tagged_log WHERE state IS NULL AND location IS NOT NULL
), contained AS MATERIALIZED (
    SELECT DISTINCT country, text, state, match_priority, lower(place_name) AS name
    FROM (SELECT DISTINCT country, text FROM unmatched)
    JOIN listed_states USING (country) JOIN place_names USING (state)
    WHERE place_name != '' AND contains(text, lower(place_name))
), votes AS (
    SELECT country, text, state, match_priority, count(*) AS names FROM contained
    WHERE regexp_matches(text, '(^|[^\p{L}\p{Nd}])' || regexp_escape(name) || '($|[^\p{L}\p{Nd}])')
    GROUP BY ALL
), best AS (
    SELECT country, text, first(state ORDER BY names DESC, match_priority) AS resolved_state,
        max(names) AS most_names, count(*) AS candidates
    FROM votes GROUP BY ALL
)
SELECT event_id, resolved_state, coalesce(most_names, 0)::INT AS matched_names,
    coalesce(candidates, 0)::INT AS candidate_states
FROM unmatched LEFT JOIN best USING (country, text)
