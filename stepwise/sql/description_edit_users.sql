, vals AS (
    SELECT period, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'description')[1].value.string_value AS d,
           list_filter(event_params, lambda p: p.key = 'original_description')[1].value.string_value AS o
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'save_description')
),
counts AS (
    SELECT period, count(DISTINCT user_pseudo_id) AS total_users,
           count(DISTINCT CASE WHEN d IS NOT NULL AND o IS NOT NULL AND d <> o THEN user_pseudo_id END) AS with_change
    FROM vals GROUP BY 1
)
SELECT p.period, coalesce(c.total_users, 0) AS total_users, coalesce(c.with_change, 0) AS with_change
FROM periods p LEFT JOIN counts c USING (period)
