-- The terms that every job's SQL may use. The dialect is DuckDB's.
WITH raw AS (
    SELECT *,
           metadata['department'] AS department,
           metadata['location'] AS location,
           id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
               AND salary IS NOT NULL AND NOT isnan(salary) AS is_clean,
           projects_completed > 25 AND satisfaction_score > 8 AND is_active AS is_high,
           projects_completed < 5 OR satisfaction_score < 4 AS is_low,
           CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult'
                WHEN age < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
           CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Medium'
                ELSE 'High' END AS salary_category,
           make_timestamp(epoch_us(last_login)) AS last_login_utc,
           coalesce(list_sort(list_distinct(skills)), []) AS held_skills
    FROM employees
),
clean AS (
    SELECT * FROM raw WHERE is_clean
),
valid_changes AS (
    SELECT DISTINCT ON (change_id) *, metadata['department'] AS department
    FROM employee_changes
    WHERE id IS NOT NULL AND (
        change_type = 'delete'
        OR change_type = 'upsert' AND name IS NOT NULL AND age IS NOT NULL AND NOT isnan(salary))
),
deciding_changes AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT id, name, age, salary, is_active, department, change_id AS last_change_id
    FROM deciding_changes WHERE change_type = 'upsert'
    UNION ALL
    SELECT id, name, age, salary, is_active, department, NULL
    FROM clean ANTI JOIN deciding_changes USING (id)
),
openings AS (
    SELECT id, department, salary FROM clean
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        last_login DESC NULLS LAST, salary DESC, age DESC, name DESC, department DESC NULLS LAST
    ) = 1
),
transitions AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_date,
           lag(is_employed, 1, false) OVER in_order AS was_employed,
           lag(department) OVER in_order AS old_department,
           lag(salary) OVER in_order AS old_salary
    FROM (
        SELECT id, changed_at, change_id, department, salary, change_type = 'upsert' AS is_employed
        FROM valid_changes
        UNION ALL BY NAME SELECT *, true AS is_employed FROM openings
    )
    WINDOW in_order AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_id IS NOT NULL
),
logins AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(login_at)) AS login_utc
    FROM login_events WHERE login_at IS NOT NULL
),
journal_documents AS (
    SELECT DISTINCT run_id, line_no, feed,
           CASE WHEN json_valid(line_text) THEN line_text END AS doc
    FROM journal_lines
),
entries AS (
    SELECT *, doc ->> 'operation' AS operation, doc ->> 'status' AS status,
           try_cast((doc ->> 'timestamp') || '+00' AS TIMESTAMPTZ) AS logged_at
    FROM journal_documents
    WHERE json_type(doc, '$.operation') = 'VARCHAR' AND json_type(doc, '$.status') = 'VARCHAR'
      AND regexp_full_match(
          doc ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND logged_at IS NOT NULL
),
entry_counts AS (
    SELECT run_id, line_no, detail, try_cast(doc ->> ('$.details.' || detail) AS BIGINT) AS amount
    FROM (SELECT *, unnest(json_keys(doc, '$.details')) AS detail FROM entries)
    WHERE json_type(doc, '$.details.' || detail) IN ('BIGINT', 'UBIGINT')
)
