SELECT id, name, department, skills
FROM clean WHERE is_active AND list_contains(skills, 'Query Tuning')
