SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, skill))::INT AS place,
       skill, count(*) AS holder_count, count(*) / staff AS holder_share
FROM (
    SELECT department, unnest(held_skills) AS skill,
           count(*) OVER (PARTITION BY department) AS staff
    FROM clean
)
GROUP BY department, skill, staff QUALIFY place <= 3
