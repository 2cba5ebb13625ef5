, counts AS (
    SELECT pev.period, r.step_no, count(*) AS events, count(DISTINCT pev.user_pseudo_id) AS users
    FROM pev JOIN roles r ON pev.event_name = r.event_name
    WHERE r.step_no IS NOT NULL GROUP BY 1, 2
)
SELECT p.period, s.step_no, s.step, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM periods p CROSS JOIN steps s LEFT JOIN counts c ON c.period = p.period AND c.step_no = s.step_no
