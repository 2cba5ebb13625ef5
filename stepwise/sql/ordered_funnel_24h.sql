, srows AS (
    SELECT pev.period, pev.user_pseudo_id, pev.event_timestamp AS ts, r.step_no
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND pev.user_pseudo_id IS NOT NULL
),
s1 AS (SELECT period, user_pseudo_id, min(ts) AS start FROM srows WHERE step_no = 1 GROUP BY 1, 2),
s2 AS (SELECT a.period, a.user_pseudo_id, a.start, min(b.ts) AS t FROM s1 a JOIN srows b USING (period, user_pseudo_id)
       WHERE b.step_no = 2 AND b.ts >= a.start AND b.ts <= a.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
s3 AS (SELECT a.period, a.user_pseudo_id, a.start, min(b.ts) AS t FROM s2 a JOIN srows b USING (period, user_pseudo_id)
       WHERE b.step_no = 3 AND b.ts >= a.t AND b.ts <= a.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
s4 AS (SELECT a.period, a.user_pseudo_id, a.start, min(b.ts) AS t FROM s3 a JOIN srows b USING (period, user_pseudo_id)
       WHERE b.step_no = 4 AND b.ts >= a.t AND b.ts <= a.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
s5 AS (SELECT a.period, a.user_pseudo_id, a.start, min(b.ts) AS t FROM s4 a JOIN srows b USING (period, user_pseudo_id)
       WHERE b.step_no = 5 AND b.ts >= a.t AND b.ts <= a.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
counts AS (
    SELECT period, 1 AS step_no, count(*) AS users FROM s1 GROUP BY 1
    UNION ALL SELECT period, 2, count(*) FROM s2 GROUP BY 1
    UNION ALL SELECT period, 3, count(*) FROM s3 GROUP BY 1
    UNION ALL SELECT period, 4, count(*) FROM s4 GROUP BY 1
    UNION ALL SELECT period, 5, count(*) FROM s5 GROUP BY 1
)
SELECT p.period, s.step_no, coalesce(c.users, 0) AS users
FROM periods p CROSS JOIN steps s LEFT JOIN counts c ON c.period = p.period AND c.step_no = s.step_no
