, deepest AS (
    SELECT period, user_pseudo_id, max(r.step_no) AS step_no
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY 1, 2
),
counts AS (SELECT period, step_no, count(*) AS users FROM deepest GROUP BY 1, 2)
SELECT p.period, s.step_no, coalesce(c.users, 0) AS users
FROM periods p CROSS JOIN steps s LEFT JOIN counts c ON c.period = p.period AND c.step_no = s.step_no
