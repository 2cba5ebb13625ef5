, adds AS (
    SELECT period, user_pseudo_id, event_timestamp,
           list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS value
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 2) AND user_pseudo_id IS NOT NULL
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY period, user_pseudo_id ORDER BY event_timestamp, value ASC NULLS LAST) AS r FROM adds
    ) WHERE r = 1
),
flags AS (
    SELECT period, user_pseudo_id,
           max(CASE WHEN event_name IN (SELECT event_name FROM roles WHERE step_no = 4) THEN 1 ELSE 0 END) AS saved,
           max(CASE WHEN event_name IN (SELECT event_name FROM roles WHERE role = 'paid') THEN 1 ELSE 0 END) AS paid
    FROM pev WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT f.period, CASE WHEN f.value IS NULL OR f.value = '' THEN 'unknown' ELSE f.value END AS source,
       count(*) AS add_users, sum(g.saved) AS save_users, sum(g.paid) AS paid_users
FROM firsts f JOIN flags g USING (period, user_pseudo_id) GROUP BY 1, 2
