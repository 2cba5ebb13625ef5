WITH rows_ AS (
    SELECT e.user_pseudo_id, list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
           e.event_timestamp AS ts, r.step_no, r.step
    FROM app_events e JOIN event_roles r USING (event_name)
    WHERE r.step_no IS NOT NULL AND e.user_pseudo_id IS NOT NULL
),
ordered AS (
    SELECT *, lag(step_no) OVER (PARTITION BY user_pseudo_id, sid ORDER BY ts, step_no) AS prev,
           row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY ts, step_no) AS seq
    FROM rows_ WHERE sid IS NOT NULL
),
paths AS (
    SELECT user_pseudo_id, sid, string_agg(step, '>' ORDER BY seq) AS path
    FROM ordered WHERE prev IS NULL OR prev <> step_no GROUP BY 1, 2
),
counts AS (SELECT path, count(*) AS sessions FROM paths GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path, sessions
FROM counts ORDER BY sessions DESC, path LIMIT 20
