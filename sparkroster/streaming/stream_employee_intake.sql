SELECT id, name, age, salary, true AS accepted, age_group, salary_category, department AS dept
FROM clean
UNION ALL
SELECT id, name, age, salary, false, NULL, NULL, NULL FROM raw WHERE NOT is_clean
