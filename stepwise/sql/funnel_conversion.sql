, counts AS (
    SELECT pev.period, r.step_no, count(*) AS events, count(DISTINCT pev.user_pseudo_id) AS users
    FROM pev JOIN roles r ON pev.event_name = r.event_name
    WHERE r.step_no IS NOT NULL GROUP BY 1, 2
),
filled AS (
    SELECT p.period, s.step_no, s.step, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
    FROM periods p CROSS JOIN steps s LEFT JOIN counts c ON c.period = p.period AND c.step_no = s.step_no
),
ratios AS (
    SELECT *,
           lag(users) OVER (PARTITION BY period ORDER BY step_no) AS prev_users,
           first_value(users) OVER (PARTITION BY period ORDER BY step_no) AS first_users
    FROM filled
),
x AS (
    SELECT *,
           CASE WHEN prev_users > 0 THEN users / prev_users * 100 END AS sx,
           CASE WHEN first_users > 0 THEN users / first_users * 100 END AS ox
    FROM ratios
)
SELECT period, step_no, step, events, users,
       CASE WHEN prev_users IS NULL THEN 100.0
            WHEN sx IS NULL THEN 0.0
            WHEN (sx * 4) % 2 = 1 THEN round(sx, 1)
            ELSE CAST(printf('%.1f', sx) AS DOUBLE) END AS step_rate,
       CASE WHEN ox IS NULL THEN 0.0
            WHEN (ox * 4) % 2 = 1 THEN round(ox, 1)
            ELSE CAST(printf('%.1f', ox) AS DOUBLE) END AS overall_rate
FROM x
