WITH checks AS (
    SELECT unnest(['age', 'salary', 'rating', 'bonus', 'projects_completed',
                   'satisfaction_score', 'level', 'zip_code']) AS rule_name,
           unnest([age BETWEEN 18 AND 80,
                   salary BETWEEN 30000 AND 200000,
                   rating BETWEEN 1 AND 5,
                   bonus BETWEEN 0 AND 50000,
                   projects_completed BETWEEN 0 AND 50,
                   satisfaction_score BETWEEN 1 AND 10,
                   regexp_full_match(metadata['level'], '[1-9]|10'),
                   regexp_full_match(address.zip_code, '[0-9]{5}')]) AS is_met
    FROM (SELECT * FROM employees UNION ALL BY NAME SELECT NULL AS id)
)
SELECT rule_name, count(is_met) AS checked_count, count(*) FILTER (NOT is_met) AS violation_count
FROM checks GROUP BY rule_name
