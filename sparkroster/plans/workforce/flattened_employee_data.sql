SELECT id, name, age, salary, is_active, join_date, last_login, rating, skills, address, bonus,
       projects_completed, satisfaction_score,
       department AS dept,
       try_cast(regexp_extract(metadata['level'], '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)
           AS level,
       location
FROM clean
