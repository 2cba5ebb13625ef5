, counts AS (
    SELECT period, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE role IN ('use', 'back')) GROUP BY 1
)
SELECT p.period, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users FROM periods p LEFT JOIN counts c USING (period)
