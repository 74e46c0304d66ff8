SELECT id, name, age, salary, last_login, count(*) OVER (PARTITION BY id) - 1 AS dropped_count
FROM clean
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_login DESC NULLS LAST, salary DESC, age DESC, name DESC) = 1
