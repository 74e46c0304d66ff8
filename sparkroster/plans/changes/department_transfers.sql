SELECT date_trunc('month', change_date)::DATE AS month_start,
       old_department AS from_department, department AS to_department,
       count(*) AS transfer_count, avg(salary::DOUBLE - old_salary) AS avg_salary_change
FROM transitions
WHERE was_employed AND is_employed AND old_department IS DISTINCT FROM department
GROUP BY ALL
