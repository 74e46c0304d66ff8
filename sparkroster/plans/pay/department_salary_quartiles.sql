SELECT id, department, salary,
       dense_rank() OVER from_top AS pay_step,
       (ntile(4) OVER (PARTITION BY department ORDER BY salary DESC, id))::INT AS quartile,
       cume_dist() OVER from_top AS cumulative_share
FROM clean WINDOW from_top AS (PARTITION BY department ORDER BY salary DESC)
