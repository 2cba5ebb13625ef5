WITH x AS (SELECT 1)
SELECT e.shard_day, e.event_timestamp, e.event_name, e.user_pseudo_id, u.plan, u.first_touch_ts, u.user_id AS account_id
FROM app_events e LEFT JOIN app_users u ON u.user_pseudo_id = e.user_pseudo_id
