SELECT employee_id, login_utc::DATE AS login_date,
       list_sort(list(DISTINCT territory)) AS territories,
       min(login_at) AS first_login_at, max(login_at) AS last_login_at
FROM logins JOIN offices USING (office_code)
WHERE employee_id IS NOT NULL AND territory IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT territory) > 1
