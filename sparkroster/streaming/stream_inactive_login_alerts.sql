SELECT DISTINCT login_id, employee_id, login_at, office_code,
       if(id IS NULL, 'unknown', 'inactive') AS reason
FROM login_events
LEFT JOIN (SELECT id, bool_or(is_active) AS is_active FROM employees GROUP BY id)
    ON id = employee_id
WHERE employee_id IS NOT NULL AND (id IS NULL OR NOT is_active)
