SELECT event_name, lower(trim(event_name)) AS canonical, count(*) AS rows, count(DISTINCT user_pseudo_id) AS users,
       event_name IN (SELECT event_name FROM event_roles) AS tracked,
       lower(trim(event_name)) IN (SELECT event_name FROM event_roles) AS canonical_tracked
FROM app_events GROUP BY 1
