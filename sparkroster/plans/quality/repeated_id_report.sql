WITH versions AS (
    SELECT *, count(*) AS copies
    FROM (SELECT * REPLACE (list_sort(map_entries(metadata)) AS metadata) FROM employees)
    WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, sum(copies)::BIGINT AS row_count, count(*) AS version_count, count(*) > 1 AS is_conflict
FROM versions GROUP BY id HAVING sum(copies) > 1
