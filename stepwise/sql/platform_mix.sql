, counts AS (
    SELECT period, r.step_no, platform, count(DISTINCT user_pseudo_id) AS users
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL GROUP BY 1, 2, 3
),
x AS (SELECT *, sum(users) OVER (PARTITION BY period, step_no) AS total FROM counts),
y AS (SELECT *, CASE WHEN total > 0 THEN users / total * 100 END AS sx FROM x)
SELECT period, step_no, platform, users,
       CASE WHEN sx IS NULL THEN 0.0 WHEN (sx * 4) % 2 = 1 THEN round(sx, 1) ELSE CAST(printf('%.1f', sx) AS DOUBLE) END AS share
FROM y
