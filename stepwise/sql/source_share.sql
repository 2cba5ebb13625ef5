, vals AS (
    SELECT period, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS value
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 2)
),
counts AS (SELECT period, value, count(DISTINCT user_pseudo_id) AS users FROM vals GROUP BY 1, 2),
top5 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY users DESC, value ASC NULLS LAST) AS rank FROM counts)
    WHERE rank <= 5
),
sources AS (SELECT * FROM (VALUES ('/studio/create'), ('/voices/library')) s(source)),
u AS (
    SELECT p.period, s.source, coalesce(t.users, 0) AS users
    FROM periods p CROSS JOIN sources s LEFT JOIN top5 t ON t.period = p.period AND t.value = s.source
),
x AS (SELECT *, sum(users) OVER (PARTITION BY period) AS total FROM u),
y AS (SELECT *, CASE WHEN total > 0 THEN users / total * 100 END AS sx FROM x)
SELECT period, source, users,
       CASE WHEN sx IS NULL THEN 0.0 WHEN (sx * 4) % 2 = 1 THEN round(sx, 1) ELSE CAST(printf('%.1f', sx) AS DOUBLE) END AS share
FROM y
