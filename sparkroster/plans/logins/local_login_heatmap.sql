SELECT territory, strftime(local_clock, '%a') AS local_weekday,
       hour(local_clock)::INT AS local_hour,
       count(*) AS login_count, count(DISTINCT employee_id) AS employee_count
FROM (
    SELECT *, login_utc + to_minutes(utc_offset_minutes) AS local_clock
    FROM logins LEFT JOIN offices USING (office_code)
)
GROUP BY ALL
