WITH seniors AS (
    SELECT * FROM clean WHERE projects_completed > 25
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY projects_completed DESC, id) = 1
)
SELECT clean.id, clean.department,
       seniors.id AS mentor_id, seniors.projects_completed AS mentor_projects
FROM clean LEFT JOIN seniors ON clean.department = seniors.department AND clean.id <> seniors.id
