WITH counted AS (
    SELECT department, date_trunc('month', join_date)::DATE AS month_start, count(*) AS hires
    FROM clean WHERE join_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT department,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM counted GROUP BY department
),
series AS (
    SELECT months.*, coalesce(hires, 0) AS hires
    FROM months LEFT JOIN counted ON months.department IS NOT DISTINCT FROM counted.department
                                 AND months.month_start = counted.month_start
)
SELECT *,
       (sum(hires) OVER by_month)::BIGINT AS cumulative_hires,
       avg(hires) OVER (by_month ROWS 2 PRECEDING) AS avg_hires_3m,
       hires - lag(hires, 12) OVER by_month AS change_on_year
FROM series WINDOW by_month AS (PARTITION BY department ORDER BY month_start)
