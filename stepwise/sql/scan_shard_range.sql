SELECT shard_date, event_date, event_timestamp, event_name, user_pseudo_id, user_id, platform, app_version, geo_country,
       event_params, event_value_usd
FROM ev WHERE shard_date BETWEEN (SELECT d FROM as_of) - 7 AND (SELECT d FROM as_of) - 1
