SELECT skill,
       count(*) AS skill_count,
       avg(salary) AS avg_salary_for_skill,
       list_sort(list_distinct(list(department))) AS departments_using_skill
FROM (SELECT unnest(skills) AS skill, salary, department FROM clean) GROUP BY skill
