SELECT minute(login_utc)::INT AS login_minute, second(login_utc)::INT AS login_second,
       count(*) AS login_count, count(DISTINCT employee_id) AS employee_count
FROM logins GROUP BY ALL
