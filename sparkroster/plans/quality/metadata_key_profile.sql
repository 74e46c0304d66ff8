WITH counted AS (
    SELECT key, value, count(*) AS n
    FROM (SELECT unnest(map_entries(metadata), recursive := true) FROM employees)
    GROUP BY key, value
)
SELECT key AS metadata_key,
       sum(n)::BIGINT AS entry_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_value_count,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_count
FROM counted GROUP BY key
