SELECT address.city AS city,
       count(*) AS employee_count,
       avg(salary) AS avg_salary,
       count(DISTINCT address.zip_code) AS zip_code_count,
       count(*) FILTER (address.street IS NULL) AS missing_street_count
FROM clean GROUP BY address.city
