SELECT change_id, id, changed_at, old_salary AS previous_salary, salary,
       (salary::DOUBLE - old_salary) / nullif(abs(old_salary), 0) AS change_share,
       salary >= 5 * old_salary::DOUBLE OR old_salary >= 5 * salary::DOUBLE AS is_suspect
FROM transitions WHERE was_employed AND is_employed AND salary <> old_salary
