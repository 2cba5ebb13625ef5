, bounds AS (SELECT min(event_day) AS lo, max(event_day) AS hi FROM ev WHERE event_day IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_day FROM bounds),
act AS (
    SELECT DISTINCT ev.event_day AS day, r.step_no, ev.user_pseudo_id
    FROM ev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND ev.user_pseudo_id IS NOT NULL AND ev.event_day IS NOT NULL
)
SELECT d.event_day, s.step_no,
       (SELECT count(DISTINCT a.user_pseudo_id) FROM act a WHERE a.step_no = s.step_no AND a.day BETWEEN d.event_day - 6 AND d.event_day) AS users
FROM days d CROSS JOIN steps s
