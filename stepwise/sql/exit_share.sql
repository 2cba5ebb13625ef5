, exits AS (SELECT event_name, role FROM roles WHERE role IN ('use', 'back')),
counts AS (
    SELECT period, event_name, count(DISTINCT user_pseudo_id) AS users
    FROM pev WHERE event_name IN (SELECT event_name FROM exits) GROUP BY 1, 2
),
u AS (
    SELECT p.period, e.event_name, coalesce(c.users, 0) AS users
    FROM periods p CROSS JOIN exits e LEFT JOIN counts c ON c.period = p.period AND c.event_name = e.event_name
),
x AS (SELECT *, sum(users) OVER (PARTITION BY period) AS total FROM u),
y AS (SELECT *, CASE WHEN total > 0 THEN users / total * 100 END AS sx FROM x)
SELECT period, event_name, users,
       CASE WHEN sx IS NULL THEN 0.0 WHEN (sx * 4) % 2 = 1 THEN round(sx, 1) ELSE CAST(printf('%.1f', sx) AS DOUBLE) END AS share
FROM y
