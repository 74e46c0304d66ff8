SELECT department,
       count(*) AS employee_count,
       avg(salary) AS avg_salary,
       max(salary) AS max_salary,
       min(salary) AS min_salary,
       sum(projects_completed)::BIGINT AS total_projects,
       avg(satisfaction_score) AS avg_satisfaction
FROM clean GROUP BY department
