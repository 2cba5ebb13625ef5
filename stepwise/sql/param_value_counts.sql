SELECT period, list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS value,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM pev WHERE event_name = (SELECT min(event_name) FROM roles WHERE step_no = 2) GROUP BY 1, 2
