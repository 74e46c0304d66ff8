SELECT *, last_login IS DISTINCT FROM previous_login AS was_updated
FROM (
    SELECT id, last_login AS previous_login,
           greatest(last_login, (SELECT max(login_at) FROM login_events WHERE employee_id = id))
               AS last_login
    FROM clean
)
