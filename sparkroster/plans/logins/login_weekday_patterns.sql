SELECT strftime(last_login_utc, '%a') AS login_day_of_week, count(*) AS login_count,
       avg(satisfaction_score) AS avg_satisfaction
FROM clean GROUP BY ALL
