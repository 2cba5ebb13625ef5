, counts AS (
    SELECT period,
           count(DISTINCT CASE WHEN r.role = 'manual_select' THEN user_pseudo_id END) AS feature_users,
           count(DISTINCT CASE WHEN r.step_no = 3 THEN user_pseudo_id END) AS step_users
    FROM pev JOIN roles r USING (event_name) GROUP BY 1
),
x AS (
    SELECT p.period, coalesce(c.feature_users, 0) AS feature_users, coalesce(c.step_users, 0) AS step_users
    FROM periods p LEFT JOIN counts c USING (period)
),
y AS (SELECT *, CASE WHEN step_users > 0 THEN feature_users / step_users * 100 END AS sx FROM x)
SELECT period, feature_users, step_users,
       CASE WHEN sx IS NULL THEN 0.0 WHEN (sx * 4) % 2 = 1 THEN round(sx, 1) ELSE CAST(printf('%.1f', sx) AS DOUBLE) END AS share
FROM y
