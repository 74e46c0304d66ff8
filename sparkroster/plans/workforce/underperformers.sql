SELECT id, name, department, is_active, projects_completed, satisfaction_score
FROM clean WHERE is_low
