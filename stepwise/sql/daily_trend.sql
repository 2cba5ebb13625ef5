, names AS (SELECT event_name FROM roles WHERE step_no BETWEEN 1 AND 4),
rows_ AS (
    SELECT ev.event_day, ev.event_name, ev.user_pseudo_id FROM ev
    WHERE ev.shard_date BETWEEN (SELECT d FROM as_of) - 14 AND (SELECT d FROM as_of) - 1
      AND ev.event_name IN (SELECT event_name FROM names) AND ev.event_day IS NOT NULL
),
daily AS (SELECT event_day, event_name, count(DISTINCT user_pseudo_id) AS users FROM rows_ GROUP BY 1, 2),
days AS (SELECT DISTINCT event_day FROM daily)
SELECT d.event_day, strftime(d.event_day, '%m-%d') AS label, n.event_name, coalesce(x.users, 0) AS users
FROM days d CROSS JOIN names n LEFT JOIN daily x ON x.event_day = d.event_day AND x.event_name = n.event_name
