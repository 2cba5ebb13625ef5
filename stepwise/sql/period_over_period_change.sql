, windows AS (
    SELECT period, 'current' AS w, lo, hi FROM periods
    UNION ALL SELECT period, 'previous', lo - n_days, lo - 1 FROM periods
),
tagged AS (
    SELECT w.period, w.w, ev.user_pseudo_id, r.step_no
    FROM ev JOIN roles r USING (event_name) JOIN windows w ON ev.shard_date BETWEEN w.lo AND w.hi
    WHERE r.step_no IS NOT NULL
),
counts AS (SELECT period, w, step_no, count(DISTINCT user_pseudo_id) AS users FROM tagged GROUP BY 1, 2, 3),
both_ AS (
    SELECT p.period, s.step_no,
           coalesce((SELECT users FROM counts c WHERE c.period = p.period AND c.step_no = s.step_no AND c.w = 'current'), 0) AS current_users,
           coalesce((SELECT users FROM counts c WHERE c.period = p.period AND c.step_no = s.step_no AND c.w = 'previous'), 0) AS previous_users
    FROM periods p CROSS JOIN steps s
),
x AS (SELECT *, CASE WHEN previous_users <> 0 THEN (current_users - previous_users) / previous_users * 100 END AS cx FROM both_)
SELECT period, step_no, current_users, previous_users,
       CASE WHEN cx IS NULL THEN NULL WHEN (abs(cx) * 4) % 2 = 1 THEN round(cx, 1) ELSE CAST(printf('%.1f', cx) AS DOUBLE) END AS change_pct
FROM x
