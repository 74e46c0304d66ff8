SELECT id, projects_completed,
       row_number() OVER (ORDER BY projects_completed DESC NULLS LAST, id) <= 2
           AND projects_completed > 25 AS is_senior_employee
FROM clean
