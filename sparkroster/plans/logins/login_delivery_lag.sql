SELECT office_code,
       count(*) AS login_count,
       count(*) FILTER (deliveries > 1) AS redelivered_count,
       count(*) FILTER (login_at IS NULL) AS untimed_count,
       count(*) FILTER (received_at < login_at) AS early_count,
       count(*) FILTER (lag > 3600) AS over_an_hour_count,
       count(*) FILTER (lag > 86400) AS over_a_day_count,
       max(lag) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(login_at)) / 1e6 AS lag, count(*) AS deliveries
    FROM login_events GROUP BY ALL
)
GROUP BY office_code
