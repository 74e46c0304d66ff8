SELECT id, name, age, salary, is_active, department, last_change_id FROM merged
