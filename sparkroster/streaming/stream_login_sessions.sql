WITH marked AS (
    SELECT employee_id, login_at,
           epoch_us(login_at) - lag(epoch_us(login_at)) OVER (
               PARTITION BY employee_id ORDER BY login_at) > 1800000000 AS follows_gap
    FROM logins WHERE employee_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY employee_id ORDER BY login_at) AS n
    FROM marked
)
SELECT employee_id, min(login_at) AS session_start, max(login_at) AS session_end,
       count(*) AS login_count
FROM numbered GROUP BY employee_id, n
