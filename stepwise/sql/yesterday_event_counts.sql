SELECT event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM ev WHERE shard_date = (SELECT d FROM as_of) - 1 GROUP BY 1
