SELECT e.user_pseudo_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
       count(*) AS events, count(DISTINCT event_date) AS active_days, coalesce(max(step_no), 0) AS deepest_step,
       (array_agg(platform ORDER BY event_timestamp DESC, platform DESC) FILTER (platform IS NOT NULL))[1] AS platform,
       (array_agg(app_version ORDER BY event_timestamp DESC, app_version DESC) FILTER (app_version IS NOT NULL))[1] AS app_version,
       (array_agg(geo_country ORDER BY event_timestamp DESC, geo_country DESC) FILTER (geo_country IS NOT NULL))[1] AS geo_country
FROM ev e LEFT JOIN roles r ON r.event_name = e.event_name
WHERE e.user_pseudo_id IS NOT NULL GROUP BY 1
