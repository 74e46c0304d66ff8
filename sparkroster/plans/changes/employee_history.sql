SELECT * EXCLUDE change_type, valid_to IS NULL AS is_current
FROM (
    SELECT change_type, change_id, id,
           (count(*) FILTER (change_type = 'upsert') OVER in_order)::INT AS version_no,
           salary, department, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
    FROM valid_changes WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, change_id)
)
WHERE change_type = 'upsert'
