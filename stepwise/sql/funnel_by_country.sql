, counts AS (
    SELECT period, geo_country, r.step_no, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL GROUP BY 1, 2, 3
),
groups AS (SELECT DISTINCT period, geo_country FROM counts)
SELECT g.period, g.geo_country, s.step_no, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM groups g CROSS JOIN steps s
LEFT JOIN counts c ON c.period = g.period AND c.geo_country IS NOT DISTINCT FROM g.geo_country AND c.step_no = s.step_no
