WITH rows_ AS (
    SELECT e.user_pseudo_id, list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
           e.event_timestamp, r.step_no
    FROM app_events e LEFT JOIN event_roles r USING (event_name)
    WHERE e.user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
       count(*) AS events, CAST(coalesce(max(step_no), 0) AS INTEGER) AS deepest_step
FROM rows_ WHERE ga_session_id IS NOT NULL GROUP BY 1, 2
