SELECT shard_day, CAST(date_diff('day', event_day, shard_date) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT user_pseudo_id) AS users
FROM ev GROUP BY 1, 2
