WITH moves AS (
    SELECT id, changed_at, CASE WHEN change_type = 'upsert' THEN department END AS department
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (SELECT id, min(department) AS department FROM raw GROUP BY id)
SELECT login_utc::DATE AS login_date,
       if(moves.id IS NULL, starts.department, moves.department) AS department,
       count(*) AS login_count
FROM logins
ASOF LEFT JOIN moves ON employee_id = moves.id AND login_at >= changed_at
LEFT JOIN starts ON employee_id = starts.id
GROUP BY 1, 2
