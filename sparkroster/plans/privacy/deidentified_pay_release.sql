WITH by_three AS (
    SELECT id, age_group, department, location, salary_category,
           count(DISTINCT id) OVER (PARTITION BY age_group, department, location) >= 5 AS at_three
    FROM clean
),
by_two AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY age_group, department) >= 5 AS at_two
    FROM by_three WHERE NOT at_three
),
by_one AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY age_group) >= 5 AS at_one
    FROM by_two WHERE NOT at_two
),
by_none AS (
    SELECT *, count(DISTINCT id) OVER () >= 5 AS at_none FROM by_one WHERE NOT at_one
)
SELECT 3 AS detail_level, age_group, department, location, salary_category
FROM by_three WHERE at_three
UNION ALL SELECT 2, age_group, department, NULL, salary_category FROM by_two WHERE at_two
UNION ALL SELECT 1, age_group, NULL, NULL, salary_category FROM by_one WHERE at_one
UNION ALL SELECT 0, NULL, NULL, NULL, salary_category FROM by_none WHERE at_none
