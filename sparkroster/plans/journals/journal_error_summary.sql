SELECT operation,
       CASE WHEN json_type(doc, '$.details.error') = 'VARCHAR'
            THEN regexp_replace(doc ->> '$.details.error', '[0-9]+', '#', 'g') END AS error_pattern,
       count(*) AS failure_count, count(DISTINCT feed) AS feed_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM entries WHERE status = 'failed' AND operation <> 'whole_run'
GROUP BY ALL
