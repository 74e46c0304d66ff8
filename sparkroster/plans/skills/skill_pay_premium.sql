SELECT skill, count(*) AS holder_count, avg((salary - mean) / nullif(mean, 0)) AS avg_premium
FROM (
    SELECT unnest(held_skills) AS skill, salary, avg(salary) OVER (PARTITION BY department) AS mean
    FROM clean
)
GROUP BY skill
