SELECT id, age, salary, name || ' User' AS full_name, age_group, salary_category,
       projects_completed > 20 AND satisfaction_score > 7 AS is_high_performer
FROM clean
