WITH held AS (
    SELECT *, unnest(held_skills) AS skill FROM clean WHERE department IS NOT NULL
),
mentees AS (SELECT DISTINCT id AS mentee_id, department, skill FROM held WHERE is_low),
mentors AS (SELECT * FROM held WHERE is_high)
SELECT mentees.*,
       first(id ORDER BY projects_completed DESC, id) AS mentor_id,
       count(DISTINCT id) AS candidate_count
FROM mentees LEFT JOIN mentors
    ON mentees.department = mentors.department AND mentees.skill = mentors.skill AND mentee_id <> id
GROUP BY ALL
