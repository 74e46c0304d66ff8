SELECT *, (salary - dept_avg_salary) / nullif(dept_avg_salary, 0) AS salary_vs_dept_avg
FROM (
    SELECT id, department, salary,
           rank() OVER from_top AS rank_in_dept,
           percent_rank() OVER from_top AS salary_percentile,
           avg(salary) OVER (PARTITION BY department) AS dept_avg_salary
    FROM clean WINDOW from_top AS (PARTITION BY department ORDER BY salary DESC)
)
