SELECT department, age_group,
       count(*) FILTER (salary_category = 'Low') AS low_count,
       count(*) FILTER (salary_category = 'Medium') AS medium_count,
       count(*) FILTER (salary_category = 'High') AS high_count
FROM clean GROUP BY department, age_group
