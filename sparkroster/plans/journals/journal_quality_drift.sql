WITH checks AS (
    SELECT run_id, line_no, feed, logged_at, removed.amount / original.amount AS removed_share
    FROM entries
    JOIN entry_counts removed USING (run_id, line_no)
    JOIN entry_counts original USING (run_id, line_no)
    WHERE operation = 'data_quality_checks' AND status = 'success'
      AND removed.detail = 'removed_count' AND removed.amount IS NOT NULL
      AND original.detail = 'original_count' AND original.amount > 0
)
SELECT run_id, line_no, feed, removed_share,
       median(removed_share) OVER (
           PARTITION BY feed ORDER BY logged_at, run_id, line_no
           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_share,
       coalesce(removed_share > 2 * usual_share, false) AS is_drift
FROM checks
