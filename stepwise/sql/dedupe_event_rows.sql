WITH g AS (
    SELECT shard_day, event_date, event_timestamp, event_name, user_pseudo_id, user_id, platform, app_version,
           geo_country, event_params, event_value_usd, count(*) AS copies
    FROM app_events
    GROUP BY ALL
)
SELECT * FROM g
