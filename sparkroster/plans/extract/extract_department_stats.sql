SELECT department, count(*) AS employee_count,
       avg(salary) AS avg_salary, max(salary) AS max_salary, min(salary) AS min_salary
FROM employee_extract
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND NOT isnan(salary)
GROUP BY department
