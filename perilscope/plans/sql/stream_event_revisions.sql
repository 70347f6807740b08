WITH revisions AS (
    SELECT DISTINCT event_id, revision_id, revised_at, change_kind = 'delete' AS is_deleted,
        TRY_CAST(regexp_extract(
            total_damage_000_us, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1
        ) AS DOUBLE) AS number,
        if(isfinite(number) AND NOT is_deleted, number, NULL) AS damage
    FROM event_revisions
)
SELECT event_id, revision_id, revised_at, is_deleted, row_number() OVER in_order AS revision_count,
    first_value(damage) OVER in_order AS first_damage, damage AS current_damage
FROM revisions
WINDOW in_order AS (PARTITION BY event_id ORDER BY revised_at, revision_id)
QUALIFY lead(revision_id) OVER in_order IS NULL
