WITH spans AS MATERIALIZED (
    SELECT DISTINCT mentor_id, mentee_id, started_on, ended_on IS NULL AS is_open,
           greatest(coalesce(ended_on - DATE '1970-01-01', 9999999999),
                    started_on - DATE '1970-01-01' + 1) AS stop_day,
           coalesce(started_on - DATE '1970-01-01', stop_day - 1) AS first_day
    FROM mentor_links
    WHERE mentee_id <> mentor_id AND coalesce(ended_on >= started_on, true)
),
judged AS (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM spans other
                       WHERE other.mentor_id = spans.mentor_id AND other.mentee_id = spans.mentee_id
                         AND other.first_day < spans.first_day AND other.stop_day > spans.first_day
           ) AS opens_mentorship,
           (SELECT count(DISTINCT other.mentee_id) FROM spans other
            WHERE other.mentor_id = spans.mentor_id AND other.started_on <= spans.started_on
              AND other.stop_day > spans.first_day) AS running
    FROM spans
)
SELECT mentor_id,
       count(DISTINCT (mentee_id, first_day)) FILTER (opens_mentorship) AS link_count,
       count(DISTINCT mentee_id) FILTER (is_open) AS open_links,
       max(running) AS peak_links,
       first(started_on ORDER BY running DESC, started_on) AS peak_reached_on
FROM judged GROUP BY mentor_id
