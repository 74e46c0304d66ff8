SELECT id, name, age, salary,
       if(is_clean, 'clean', 'quarantine') AS destination,
       nullif(concat_ws(',',
           CASE WHEN id IS NULL THEN 'null_id' END,
           CASE WHEN name IS NULL THEN 'null_name' END,
           CASE WHEN age IS NULL THEN 'null_age' END,
           CASE WHEN salary IS NULL THEN 'null_salary' END,
           CASE WHEN isnan(salary) THEN 'nan_salary' END), '') AS reasons
FROM raw
