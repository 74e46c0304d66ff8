SELECT unnest(['has_mentee', 'has_mentor', 'has_start', 'joins_two_people', 'ends_after_start'])
           AS rule_name,
       unnest([count(*), count(*), count(*),
               count(mentee_id = mentor_id), count(ended_on - started_on)]) AS checked_count,
       unnest([count(*) FILTER (mentee_id IS NULL),
               count(*) FILTER (mentor_id IS NULL),
               count(*) FILTER (started_on IS NULL),
               count(*) FILTER (mentee_id = mentor_id),
               count(*) FILTER (ended_on < started_on)]) AS violation_count
FROM mentor_links
