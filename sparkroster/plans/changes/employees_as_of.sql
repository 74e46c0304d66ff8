WITH decided AS (
    SELECT * FROM valid_changes WHERE changed_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, name, age, salary, is_active, department, change_id AS last_change_id
FROM decided WHERE change_type = 'upsert'
UNION ALL
SELECT id, name, age, salary, is_active, department, NULL FROM clean ANTI JOIN decided USING (id)
