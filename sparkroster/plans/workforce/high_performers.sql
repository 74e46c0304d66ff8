SELECT id, name, department, salary, projects_completed, satisfaction_score
FROM clean WHERE is_high
