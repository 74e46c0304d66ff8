SELECT to_timestamp(epoch(date_trunc('hour', login_utc))) AS window_start, office_code,
       count(*) AS login_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(login_at) > 3600000000) AS late_count
FROM logins GROUP BY ALL
