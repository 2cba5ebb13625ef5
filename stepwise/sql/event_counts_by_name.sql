SELECT period, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM pev WHERE event_name IN (SELECT event_name FROM roles) GROUP BY 1, 2
