WITH codes AS (
    SELECT 'employees.location' AS source_field, location AS office_code FROM raw
    UNION ALL SELECT 'login_events.office_code', office_code FROM login_events
),
ids AS (
    SELECT 'login_events.employee_id' AS source_field, employee_id AS id FROM login_events
    UNION ALL SELECT 'mentor_links.mentee_id', mentee_id FROM mentor_links
    UNION ALL SELECT 'mentor_links.mentor_id', mentor_id FROM mentor_links
),
missing AS (
    SELECT source_field, office_code AS missing_value
    FROM codes ANTI JOIN offices USING (office_code)
    UNION ALL SELECT source_field, id::VARCHAR FROM ids ANTI JOIN employees USING (id)
)
SELECT source_field, missing_value, count(*) AS row_count
FROM missing WHERE missing_value IS NOT NULL GROUP BY ALL
