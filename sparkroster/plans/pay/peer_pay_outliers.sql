SELECT *, if(salary > peer_median, 'above', 'below') AS direction
FROM (
    SELECT id, department, metadata['level'] AS level_text, salary,
           count(*) OVER peers AS peer_count,
           median(salary::DOUBLE) OVER peers AS peer_median
    FROM clean
    WHERE isfinite(salary) AND department IS NOT NULL AND metadata['level'] IS NOT NULL
    WINDOW peers AS (PARTITION BY department, metadata['level'])
)
WHERE peer_count >= 5 AND peer_median > 0
  AND (salary > 1.25 * peer_median OR salary < 0.75 * peer_median)
