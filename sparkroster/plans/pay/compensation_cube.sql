SELECT ['both', 'department', 'location', 'company'][grouping(department, location) + 1] AS grain,
       department, location,
       count(*) AS employee_count,
       sum(salary::DOUBLE) AS total_salary,
       count(*) FILTER (NOT isnan(bonus)) AS bonus_count,
       coalesce(sum(bonus::DOUBLE) FILTER (NOT isnan(bonus)), 0) AS total_bonus
FROM clean GROUP BY CUBE (department, location) HAVING count(*) > 0
