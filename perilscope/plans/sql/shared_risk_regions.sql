-- uses: historical_log
WITH RECURSIVE named AS (
    SELECT *, count(*) OVER (PARTITION BY state) AS events
    FROM (SELECT row_no, unnest(states) AS state FROM historical_log)
), links AS (
    SELECT one.state, other.state AS reached
    FROM named one JOIN named other USING (row_no) WHERE one.state != other.state
    GROUP BY one.state, other.state, one.events, other.events
    HAVING count(*) >= 2 AND 100 * count(*) >= one.events + other.events - count(*)
), chains AS (
    SELECT DISTINCT state, state AS reached FROM named
    UNION
    SELECT chains.state, links.reached FROM chains JOIN links ON links.state = chains.reached
)
SELECT state, min(reached) AS region_name, count(*) AS region_size,
    (SELECT count(*) FROM links WHERE links.state = chains.state) AS link_count
FROM chains GROUP BY state
