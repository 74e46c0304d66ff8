WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([mentee_id, mentor_id]) AS a, unnest([mentor_id, mentee_id]) AS b
    FROM mentor_links WHERE mentee_id IS NOT NULL AND mentor_id IS NOT NULL
),
least_seen (employee_id, network_id) USING KEY (employee_id) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(news.network_id)
    FROM least_seen news
    JOIN edges ON a = news.employee_id
    JOIN recurring.least_seen known ON known.employee_id = b
    WHERE news.network_id < known.network_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM least_seen
