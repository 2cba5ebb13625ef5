WITH rows_ AS (
    SELECT e.event_timestamp + INTERVAL 8 HOUR AS t, e.user_pseudo_id, r.step_no
    FROM app_events e JOIN event_roles r USING (event_name) WHERE r.step_no IS NOT NULL
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, step_no,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM rows_ GROUP BY 1, 2, 3
