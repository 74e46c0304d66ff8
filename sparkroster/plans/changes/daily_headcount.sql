WITH movements AS (
    SELECT department, change_date, if(was_employed, 'moved_in', 'joined') AS kind, 1 AS heads
    FROM transitions
    WHERE is_employed AND (NOT was_employed OR old_department IS DISTINCT FROM department)
    UNION ALL
    SELECT old_department, change_date, if(is_employed, 'moved_out', 'departed'), -1
    FROM transitions
    WHERE was_employed AND (NOT is_employed OR old_department IS DISTINCT FROM department)
),
calendar AS (
    SELECT *
    FROM (SELECT department FROM openings UNION SELECT department FROM movements),
         (SELECT unnest(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY))::DATE
                     AS change_date
          FROM transitions)
)
SELECT calendar.department, calendar.change_date,
       count(*) FILTER (kind = 'joined') AS joined_count,
       count(*) FILTER (kind = 'moved_in') AS moved_in_count,
       count(*) FILTER (kind = 'departed') AS departed_count,
       count(*) FILTER (kind = 'moved_out') AS moved_out_count,
       (SELECT count(*) FROM openings WHERE department IS NOT DISTINCT FROM calendar.department)
           + (sum(coalesce(sum(heads), 0))
               OVER (PARTITION BY calendar.department ORDER BY calendar.change_date))::BIGINT
           AS closing_headcount
FROM calendar LEFT JOIN movements
    ON movements.department IS NOT DISTINCT FROM calendar.department
   AND movements.change_date = calendar.change_date
GROUP BY calendar.department, calendar.change_date
