WITH held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY skill) AS holders
    FROM (SELECT row_number() OVER () AS record, unnest(held_skills) AS skill FROM clean)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count,
       count(*) * (SELECT count(DISTINCT record) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.record = b.record AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
