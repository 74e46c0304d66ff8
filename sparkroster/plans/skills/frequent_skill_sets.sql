WITH RECURSIVE held AS MATERIALIZED (
    SELECT row_number() OVER () AS record, count(*) OVER () AS n, unnest(held_skills) AS skill
    FROM clean
),
grown AS (
    SELECT record, n, [skill] AS skill_set, count(*) OVER (PARTITION BY skill) AS holder_count
    FROM held
    UNION ALL
    SELECT record, grown.n, list_append(skill_set, skill),
           count(*) OVER (PARTITION BY skill_set, skill)
    FROM grown JOIN held USING (record)
    WHERE skill > skill_set[-1] AND len(skill_set) < 4
      AND holder_count >= greatest(5, grown.n / 1000)
)
SELECT DISTINCT skill_set, len(skill_set)::INT AS set_size, holder_count,
       holder_count / n AS support
FROM grown WHERE len(skill_set) > 1 AND holder_count >= greatest(5, n / 1000)
