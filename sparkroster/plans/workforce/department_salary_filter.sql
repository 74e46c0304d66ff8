SELECT id, name, salary, location FROM clean WHERE department = 'Engineering' AND salary > 50000
