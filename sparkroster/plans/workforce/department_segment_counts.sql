SELECT department,
       count(*) AS employee_count,
       count(*) FILTER (is_active) AS active_count,
       count(*) FILTER (salary > 60000) AS well_paid_count,
       count(*) FILTER (is_high) AS high_performer_count,
       count(*) FILTER (is_low) AS underperformer_count
FROM clean GROUP BY department
