SELECT id, department, join_date, day(join_date)::INT AS join_day, salary,
       (join_date - lag(join_date) OVER in_order)::INT AS days_since_previous,
       lag(salary) OVER in_order AS previous_salary,
       lead(salary) OVER in_order AS next_salary
FROM clean WHERE join_date IS NOT NULL
WINDOW in_order AS (PARTITION BY department ORDER BY join_date, id, salary)
