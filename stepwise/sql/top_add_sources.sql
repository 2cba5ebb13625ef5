, vals AS (
    SELECT period, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'from')[1].value.string_value AS value
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 2)
),
counts AS (
    SELECT period, value, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM vals GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY users DESC, value ASC NULLS LAST) AS rank FROM counts
)
SELECT period, CAST(rank AS INTEGER) AS rank, value,
       CASE WHEN value IS NULL OR value = '' THEN 'unknown' ELSE value END AS label, events, users
FROM ranked WHERE rank <= 5
