SELECT id, salary,
       rank() OVER from_top AS company_rank,
       percent_rank() OVER from_top AS salary_percentile,
       sum(salary::DOUBLE) OVER from_top / nullif(sum(salary::DOUBLE) OVER (), 0) AS payroll_share
FROM clean WHERE isfinite(salary) WINDOW from_top AS (ORDER BY salary DESC)
