SELECT user_pseudo_id, count(*) AS events, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM app_events
WHERE user_pseudo_id IS NOT NULL AND user_pseudo_id NOT IN (SELECT user_pseudo_id FROM app_users)
GROUP BY 1
