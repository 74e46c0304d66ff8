WITH RECURSIVE current_links AS MATERIALIZED (
    SELECT mentee_id, mentor_id FROM mentor_links WHERE ended_on IS NULL AND mentee_id <> mentor_id
    QUALIFY row_number() OVER (
        PARTITION BY mentee_id ORDER BY started_on DESC NULLS LAST, link_id DESC) = 1
),
below AS (
    SELECT mentee_id, mentor_id AS top_mentor_id, 1 AS depth
    FROM current_links WHERE mentor_id NOT IN (SELECT mentee_id FROM current_links)
    UNION ALL
    SELECT link.mentee_id, top_mentor_id, depth + 1
    FROM below JOIN current_links link ON link.mentor_id = below.mentee_id
)
SELECT mentee_id, mentor_id, top_mentor_id, depth, depth IS NULL AS in_loop
FROM current_links LEFT JOIN below USING (mentee_id)
