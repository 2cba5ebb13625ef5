, counts AS (
    SELECT event_day, r.step_no, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
    FROM ev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND event_day IS NOT NULL GROUP BY 1, 2
),
days AS (SELECT DISTINCT event_day FROM counts)
SELECT d.event_day, s.step_no, s.step, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM days d CROSS JOIN steps s LEFT JOIN counts c ON c.event_day = d.event_day AND c.step_no = s.step_no
