WITH rows_ AS (
    SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
           event_timestamp, event_name
    FROM app_events WHERE user_pseudo_id IS NOT NULL
),
pairs AS (
    SELECT user_pseudo_id, sid, event_name,
           lead(event_name) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, event_name) AS next_event_name
    FROM rows_ WHERE sid IS NOT NULL
)
SELECT event_name, next_event_name, count(*) AS transitions, count(DISTINCT (user_pseudo_id, sid)) AS sessions
FROM pairs WHERE next_event_name IS NOT NULL GROUP BY 1, 2
