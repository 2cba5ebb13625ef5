, vals AS (
    SELECT period, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS value
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 2)
),
canon AS (
    SELECT *, CASE WHEN value IS NULL OR value = '' THEN 'unknown' ELSE lower(trim(value)) END AS canonical FROM vals
),
raw AS (SELECT period, value, canonical, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM canon GROUP BY 1, 2, 3),
cu AS (SELECT period, canonical, count(DISTINCT user_pseudo_id) AS canonical_users FROM canon GROUP BY 1, 2)
SELECT r.period, r.value, r.canonical, r.events, r.users, c.canonical_users FROM raw r JOIN cu c USING (period, canonical)
