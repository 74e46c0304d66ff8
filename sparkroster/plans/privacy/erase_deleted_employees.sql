WITH erased AS (
    SELECT coalesce(list(id), []) AS ids FROM deciding_changes WHERE change_type = 'delete'
),
mentions AS (
    SELECT 'employees' AS table_name, [id] AS people FROM employees
    UNION ALL SELECT 'employee_extract', [id] FROM employee_extract
    UNION ALL SELECT 'employee_changes', [id] FROM employee_changes
    UNION ALL SELECT 'login_events', [employee_id] FROM login_events
    UNION ALL SELECT 'mentor_links', [mentee_id, mentor_id] FROM mentor_links
),
marked AS (
    SELECT table_name, people, list_filter(people, lambda person: person IN ids) AS hits
    FROM mentions, erased
)
SELECT table_name,
       count(people) AS rows_before,
       count(people) FILTER (len(hits) > 0) AS rows_removed,
       coalesce(len(list_distinct(flatten(list(hits)))), 0) AS people_erased,
       count(people) FILTER (len(hits) = 0) AS rows_after,
       coalesce(len(list_distinct(flatten(list(people) FILTER (len(hits) = 0)))), 0) AS people_after
FROM unnest(['employees', 'employee_extract', 'employee_changes', 'login_events', 'mentor_links'])
    AS listed(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
