SELECT department, count(*) AS employee_count,
       avg(salary) AS avg_salary, max(salary) AS max_salary, min(salary) AS min_salary
FROM merged GROUP BY department
