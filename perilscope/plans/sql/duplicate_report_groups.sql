-- uses: tagged_log
WITH RECURSIVE reports AS (
    SELECT DISTINCT event_id, hazard, magnitude, start_date, unnest(states) AS state
    FROM tagged_log WHERE isfinite(magnitude)
), links AS (
    SELECT DISTINCT one.event_id, other.event_id AS reached
    FROM reports one JOIN reports other USING (hazard, magnitude, state)
    WHERE abs(one.start_date - other.start_date) <= 2 AND one.event_id != other.event_id
), chains AS (
    SELECT * FROM links
    UNION
    SELECT chains.event_id, links.reached FROM chains JOIN links ON links.event_id = chains.reached
)
SELECT event_id, min(reached) AS group_id, count(*) AS group_size FROM chains GROUP BY ALL
