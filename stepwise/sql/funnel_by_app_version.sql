, counts AS (
    SELECT period, platform, app_version, r.step_no, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL GROUP BY 1, 2, 3, 4
),
groups AS (SELECT DISTINCT period, platform, app_version FROM counts)
SELECT g.period, g.platform, g.app_version, s.step_no, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM groups g CROSS JOIN steps s
LEFT JOIN counts c ON c.period = g.period AND c.platform IS NOT DISTINCT FROM g.platform
     AND c.app_version IS NOT DISTINCT FROM g.app_version AND c.step_no = s.step_no
