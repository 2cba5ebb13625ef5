, srows AS (
    SELECT pev.period, pev.user_pseudo_id,
           list_filter(pev.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
           pev.event_timestamp AS ts, r.step_no
    FROM pev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND pev.user_pseudo_id IS NOT NULL
),
k AS (SELECT * FROM srows WHERE sid IS NOT NULL),
s1 AS (SELECT period, user_pseudo_id, sid, min(ts) AS t FROM k WHERE step_no = 1 GROUP BY 1, 2, 3),
s2 AS (SELECT a.period, a.user_pseudo_id, a.sid, min(b.ts) AS t FROM s1 a JOIN k b USING (period, user_pseudo_id, sid)
       WHERE b.step_no = 2 AND b.ts >= a.t GROUP BY 1, 2, 3),
s3 AS (SELECT a.period, a.user_pseudo_id, a.sid, min(b.ts) AS t FROM s2 a JOIN k b USING (period, user_pseudo_id, sid)
       WHERE b.step_no = 3 AND b.ts >= a.t GROUP BY 1, 2, 3),
s4 AS (SELECT a.period, a.user_pseudo_id, a.sid, min(b.ts) AS t FROM s3 a JOIN k b USING (period, user_pseudo_id, sid)
       WHERE b.step_no = 4 AND b.ts >= a.t GROUP BY 1, 2, 3),
s5 AS (SELECT a.period, a.user_pseudo_id, a.sid, min(b.ts) AS t FROM s4 a JOIN k b USING (period, user_pseudo_id, sid)
       WHERE b.step_no = 5 AND b.ts >= a.t GROUP BY 1, 2, 3),
counts AS (
    SELECT period, 1 AS step_no, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users FROM s1 GROUP BY 1
    UNION ALL SELECT period, 2, count(*), count(DISTINCT user_pseudo_id) FROM s2 GROUP BY 1
    UNION ALL SELECT period, 3, count(*), count(DISTINCT user_pseudo_id) FROM s3 GROUP BY 1
    UNION ALL SELECT period, 4, count(*), count(DISTINCT user_pseudo_id) FROM s4 GROUP BY 1
    UNION ALL SELECT period, 5, count(*), count(DISTINCT user_pseudo_id) FROM s5 GROUP BY 1
)
SELECT p.period, s.step_no, coalesce(c.sessions, 0) AS sessions, coalesce(c.users, 0) AS users
FROM periods p CROSS JOIN steps s LEFT JOIN counts c ON c.period = p.period AND c.step_no = s.step_no
