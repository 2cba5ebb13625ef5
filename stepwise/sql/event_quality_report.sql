, groups AS (
    SELECT shard_day, event_date, event_name, user_pseudo_id, event_params, count(*) AS copies
    FROM app_events
    GROUP BY shard_day, event_date, event_timestamp, event_name, user_pseudo_id, user_id, platform, app_version,
             geo_country, event_params, event_value_usd
)
SELECT shard_day,
       sum(copies) AS rows,
       sum(copies - 1) AS repeated_rows,
       sum(CASE WHEN user_pseudo_id IS NULL THEN copies ELSE 0 END) AS null_user_rows,
       sum(CASE WHEN try_strptime(event_date, '%Y%m%d') < try_strptime(shard_day, '%Y%m%d') THEN copies ELSE 0 END) AS late_rows,
       sum(CASE WHEN event_name <> lower(trim(event_name)) THEN copies ELSE 0 END) AS variant_name_rows,
       sum(CASE WHEN coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id')), 0) = 0 THEN copies ELSE 0 END) AS no_session_rows,
       sum(CASE WHEN len(event_params) <> len(list_distinct(list_transform(event_params, lambda p: p.key))) THEN copies ELSE 0 END) AS repeated_key_rows
FROM groups GROUP BY 1
