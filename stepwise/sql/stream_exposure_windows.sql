WITH x AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp, TIMESTAMP '1970-01-01') AS window_start, user_pseudo_id
    FROM app_events WHERE event_name IN (SELECT event_name FROM event_roles WHERE step_no = 1)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM x GROUP BY 1
