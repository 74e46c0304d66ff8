SELECT employee_id, count(*) AS row_estimate
FROM login_events WHERE employee_id IS NOT NULL GROUP BY employee_id
HAVING count(*) * 1000 >= (SELECT count(employee_id) FROM login_events)
