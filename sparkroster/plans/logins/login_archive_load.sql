SELECT make_timestamp(epoch_us(login_at))::DATE AS login_date,
       count(DISTINCT login_id) AS row_count, count(DISTINCT employee_id) AS employee_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM login_events GROUP BY login_date
