, seg AS (
    SELECT pev.period, r.step_no, pev.user_pseudo_id,
           CASE WHEN pev.user_pseudo_id IS NULL OR u.user_pseudo_id IS NULL THEN 'unknown'
                WHEN CAST(u.first_touch_ts + INTERVAL 8 HOUR AS DATE) BETWEEN p.lo AND p.hi THEN 'new'
                ELSE 'returning' END AS segment
    FROM pev JOIN roles r USING (event_name) JOIN periods p ON p.period = pev.period
    LEFT JOIN app_users u ON u.user_pseudo_id = pev.user_pseudo_id
    WHERE r.step_no IS NOT NULL
),
counts AS (SELECT period, segment, step_no, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM seg GROUP BY 1, 2, 3),
segments AS (SELECT * FROM (VALUES ('new'), ('returning'), ('unknown')) s(segment))
SELECT p.period, g.segment, s.step_no, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM periods p CROSS JOIN segments g CROSS JOIN steps s
LEFT JOIN counts c ON c.period = p.period AND c.segment = g.segment AND c.step_no = s.step_no
