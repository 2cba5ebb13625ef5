WITH x AS (SELECT 1)
SELECT shard_day, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS string_value,
       list_filter(event_params, lambda p: p.key = 'from')[1].value.int_value AS int_value,
       list_filter(event_params, lambda p: p.key = 'from')[1].value.double_value AS double_value
FROM app_events WHERE event_name = (SELECT min(event_name) FROM event_roles WHERE step_no = 2)
