WITH years AS (
    SELECT department, year(join_date)::INT AS join_year, count(*) AS hires
    FROM clean WHERE join_date IS NOT NULL GROUP BY ALL
)
SELECT department,
       {lowest: min(salary), highest: max(salary)} AS salary_range,
       coalesce(histogram(location), MAP {})::MAP(VARCHAR, BIGINT) AS headcount_by_location,
       coalesce((SELECT list({join_year: join_year, hires: hires} ORDER BY join_year) FROM years
                 WHERE years.department IS NOT DISTINCT FROM clean.department), []) AS hires_by_year
FROM clean GROUP BY department
