SELECT year(join_date)::INT AS join_year, month(join_date)::INT AS join_month,
       count(*) AS hires_that_month, avg(salary) AS avg_salary_for_hires
FROM clean GROUP BY ALL
