SELECT id, name, age, salary, is_active,
       CASE WHEN regexp_full_match(join_date, ' *\d{4}-\d\d-\d\d *')
             AND join_date NOT LIKE '%0000-%'
            THEN try_cast(trim(join_date) AS DATE) END AS join_date,
       department, (department IS NOT NULL)::INT AS metadata_size
FROM employee_extract
