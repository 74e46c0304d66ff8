SELECT id, change_id, changed_at, name, salary, is_active, department
FROM deciding_changes WHERE change_type = 'upsert'
