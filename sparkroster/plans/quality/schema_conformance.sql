WITH expected (column_name, expected_type) AS (VALUES
    ('id', 'bigint'), ('name', 'string'), ('age', 'int'), ('salary', 'float'),
    ('is_active', 'boolean'), ('join_date', 'date'), ('last_login', 'timestamp'),
    ('rating', 'decimal(10,2)'), ('skills', 'array<string>'), ('metadata', 'map<string,string>'),
    ('address', 'struct<street:string,city:string,zip_code:string>'), ('bonus', 'float'),
    ('projects_completed', 'int'), ('satisfaction_score', 'float')
),
wanted AS (
    SELECT unnest(['employees', 'employee_extract', 'employee_changes']) AS table_name, *
    FROM expected
),
described AS (
    SELECT 'employees' AS table_name, * FROM (DESCRIBE employees)
    UNION ALL SELECT 'employee_extract', * FROM (DESCRIBE employee_extract)
    UNION ALL SELECT 'employee_changes', * FROM (DESCRIBE employee_changes)
),
nulls AS (
    UNPIVOT (
        SELECT 'employees' AS table_name, count(*) - count(COLUMNS(*)) FROM employees
        UNION ALL BY NAME
        SELECT 'employee_extract' AS table_name, count(*) - count(COLUMNS(*)) FROM employee_extract
        UNION ALL BY NAME
        SELECT 'employee_changes' AS table_name, count(*) - count(COLUMNS(*)) FROM employee_changes
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE null_count
),
actual AS (
    SELECT table_name, column_name, null_count,
           CASE column_type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'INTEGER' THEN 'int'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
               WHEN 'VARCHAR[]' THEN 'array<string>'
               WHEN 'MAP(VARCHAR, VARCHAR)' THEN 'map<string,string>'
               WHEN 'STRUCT(street VARCHAR, city VARCHAR, zip_code VARCHAR)'
                   THEN 'struct<street:string,city:string,zip_code:string>'
               ELSE lower(column_type)
           END AS actual_type
    FROM described JOIN nulls USING (table_name, column_name)
)
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS status,
       null_count
FROM wanted FULL JOIN actual USING (table_name, column_name)
