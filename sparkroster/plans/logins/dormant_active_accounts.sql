WITH seen AS (
    SELECT id, max(last_login) AS last_seen
    FROM (SELECT id, last_login FROM clean UNION ALL SELECT employee_id, login_at FROM login_events)
    WHERE last_login < TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY id
)
SELECT id, last_seen,
       (DATE '2026-03-01' - make_timestamp(epoch_us(last_seen))::DATE)::INT AS idle_days
FROM (SELECT DISTINCT id FROM clean WHERE is_active) LEFT JOIN seen USING (id)
WHERE last_seen IS NULL OR idle_days > 90
