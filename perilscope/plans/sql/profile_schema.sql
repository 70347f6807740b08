WITH counts AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(magnitude, 'NaN') AS magnitude) FROM disaster_events WHERE country = 'India')
), kinds AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
        CASE column_type
            WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'integer'
        END AS value_kind
    FROM (DESCRIBE disaster_events)
)
SELECT * FROM kinds
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null) USING (column_name)
