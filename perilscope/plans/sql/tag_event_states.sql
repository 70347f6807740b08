-- uses: tagged_log
SELECT event_id, state, len(states)::INT AS state_count, coalesce(array_to_string(states, '|'), '') AS matched_states
FROM tagged_log
