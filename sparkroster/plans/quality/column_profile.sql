WITH cells AS (
    SELECT is_real, unnest([
        {field_name: 'id', text: id::VARCHAR, number: id::DOUBLE},
        ('name', name, NULL),
        ('age', age::VARCHAR, age),
        ('salary', if(salary = 0, '0', salary::VARCHAR), salary),
        ('is_active', is_active::VARCHAR, NULL),
        ('join_date', join_date::VARCHAR, NULL),
        ('last_login', epoch_us(last_login)::VARCHAR, NULL),
        ('rating', rating::VARCHAR, rating),
        ('bonus', if(bonus = 0, '0', bonus::VARCHAR), bonus),
        ('projects_completed', projects_completed::VARCHAR, projects_completed),
        ('satisfaction_score', if(satisfaction_score = 0, '0', satisfaction_score::VARCHAR),
            satisfaction_score),
        ('address.street', address.street, NULL),
        ('address.city', address.city, NULL),
        ('address.zip_code', address.zip_code, NULL)
    ], recursive := true)
    FROM (SELECT true AS is_real, * FROM employees UNION ALL BY NAME SELECT false AS is_real)
)
SELECT field_name,
       count(*) FILTER (is_real AND text IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(DISTINCT text) AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM cells GROUP BY field_name
