SELECT 'department_aggregations' AS dataset, count(*) AS row_count
FROM (SELECT DISTINCT department FROM clean)
UNION ALL SELECT 'skill_statistics', count(*) FROM (SELECT DISTINCT unnest(skills) FROM clean)
UNION ALL SELECT 'flattened_employee_data', count(*) FROM clean
UNION ALL SELECT 'high_performers', count(*) FROM clean WHERE is_high
UNION ALL SELECT 'underperformers', count(*) FROM clean WHERE is_low
UNION ALL SELECT 'employee_with_mentor_flags', count(*) FROM clean
UNION ALL SELECT 'hiring_trends', count(*)
FROM (SELECT DISTINCT year(join_date), month(join_date) FROM clean)
UNION ALL SELECT 'login_patterns', count(*) FROM (SELECT DISTINCT hour(last_login_utc) FROM clean)
