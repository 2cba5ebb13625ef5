, a AS (SELECT DISTINCT period, user_pseudo_id FROM pev WHERE user_pseudo_id IS NOT NULL
        AND event_name IN (SELECT event_name FROM roles WHERE role = 'save')),
b AS (SELECT DISTINCT period, user_pseudo_id FROM pev WHERE user_pseudo_id IS NOT NULL
        AND event_name IN (SELECT event_name FROM roles WHERE role = 'use'))
SELECT p.period,
       (SELECT count(*) FROM a WHERE a.period = p.period) AS a_users,
       (SELECT count(*) FROM b WHERE b.period = p.period) AS b_users,
       (SELECT count(*) FROM a JOIN b USING (period, user_pseudo_id) WHERE a.period = p.period) AS both_users
FROM periods p
