WITH ours AS (
    SELECT id, count(*) AS n,
           list_sort(list(DISTINCT COLUMNS(['name', 'age', 'salary', 'is_active', 'department'])))
    FROM raw WHERE id IS NOT NULL GROUP BY id
),
theirs AS (
    SELECT id, count(*) AS n,
           list_sort(list(DISTINCT COLUMNS(['name', 'age', 'salary', 'is_active', 'department'])))
    FROM employee_extract WHERE id IS NOT NULL GROUP BY id
)
SELECT id,
       CASE WHEN theirs.n IS NULL THEN 'only_employees' WHEN ours.n IS NULL THEN 'only_extract'
            ELSE 'different' END AS status,
       coalesce(ours.n, 0) AS employees_rows,
       coalesce(theirs.n, 0) AS extract_rows,
       CASE WHEN status = 'different' THEN concat_ws(',',
           CASE WHEN ours.name IS DISTINCT FROM theirs.name THEN 'name' END,
           CASE WHEN ours.age IS DISTINCT FROM theirs.age THEN 'age' END,
           CASE WHEN ours.salary IS DISTINCT FROM theirs.salary THEN 'salary' END,
           CASE WHEN ours.is_active IS DISTINCT FROM theirs.is_active THEN 'is_active' END,
           CASE WHEN ours.department IS DISTINCT FROM theirs.department THEN 'department' END)
       END AS differing_columns
FROM ours FULL JOIN theirs USING (id)
WHERE differing_columns IS DISTINCT FROM ''
