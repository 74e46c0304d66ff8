SELECT operation,
       count(*) AS entry_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(elapsed) AS timed_count,
       avg(elapsed) AS avg_seconds,
       max(elapsed) AS max_seconds
FROM (
    SELECT own.*, (epoch_us(own.logged_at) - epoch_us(previous.logged_at)) / 1e6 AS elapsed
    FROM entries own LEFT JOIN entries previous
        ON own.run_id = previous.run_id AND own.line_no = previous.line_no::BIGINT + 1
)
GROUP BY operation
