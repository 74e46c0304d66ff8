SELECT department, year(join_date)::INT AS join_year,
       count(*) AS hires,
       avg(is_active::INT) AS active_share,
       avg(rating::DOUBLE) AS avg_rating,
       avg(projects_completed) AS avg_projects
FROM clean GROUP BY ALL
