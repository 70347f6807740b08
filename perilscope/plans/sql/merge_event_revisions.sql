WITH winners AS (
    SELECT * FROM event_revisions
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT * FROM disaster_events ANTI JOIN winners USING (event_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, revised_at) FROM winners WHERE change_kind != 'delete'
