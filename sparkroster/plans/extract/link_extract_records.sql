WITH exported AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, id, name AS stored_name,
           nullif(lower(trim(name, ' ')), '') AS name, age,
           CASE WHEN NOT isnan(salary) THEN salary END AS salary,
           nullif(lower(trim(join_date, ' ')), '') AS join_date,
           nullif(lower(trim(department, ' ')), '') AS department
    FROM employee_extract
),
known AS (
    SELECT id, lower(trim(name, ' ')) AS name, age, salary, join_date::VARCHAR AS join_date,
           lower(trim(department, ' ')) AS department
    FROM raw WHERE id IS NOT NULL
),
-- Rows that agree on four fields agree on the name or on the first day.
pairs AS (
    SELECT e, k FROM exported e JOIN known k ON e.name = k.name
    UNION ALL SELECT e, k FROM exported e JOIN known k ON e.join_date = k.join_date
),
scored AS (
    SELECT e.serial, k.id, list_sum([
               e.name = k.name, e.age = k.age, e.salary = k.salary,
               e.join_date = k.join_date, e.department = k.department]::INT[])::INT AS score
    FROM pairs
),
best AS (
    SELECT * FROM scored WHERE score >= 4 QUALIFY score = max(score) OVER (PARTITION BY serial)
)
SELECT exported.id AS extract_id, stored_name AS name, max(score) AS best_score,
       count(DISTINCT best.id) AS best_count,
       CASE WHEN best_count = 1 THEN min(best.id) END AS matched_id
FROM exported LEFT JOIN best USING (serial)
GROUP BY serial, exported.id, stored_name
