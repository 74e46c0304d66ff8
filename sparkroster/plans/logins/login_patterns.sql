SELECT hour(last_login_utc)::INT AS login_hour, count(*) AS login_count,
       avg(satisfaction_score) AS avg_satisfaction_during_hour
FROM clean GROUP BY ALL
