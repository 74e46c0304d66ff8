SELECT department,
       count(*) AS employee_count,
       quantile_cont(salary::DOUBLE, 0.10) AS p10,
       quantile_cont(salary::DOUBLE, 0.25) AS p25,
       quantile_cont(salary::DOUBLE, 0.50) AS p50,
       quantile_cont(salary::DOUBLE, 0.75) AS p75,
       quantile_cont(salary::DOUBLE, 0.90) AS p90
FROM clean WHERE isfinite(salary) GROUP BY department
