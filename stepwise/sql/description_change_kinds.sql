, vals AS (
    SELECT period, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'description')[1].value.string_value AS d,
           list_filter(event_params, lambda p: p.key = 'original_description')[1].value.string_value AS o
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'save_description')
),
kinds AS (
    SELECT period, user_pseudo_id,
           CASE WHEN d IS NULL OR o IS NULL THEN 'missing'
                WHEN d = o THEN 'same'
                WHEN trim(d) = trim(o) THEN 'blank_only'
                WHEN lower(d) = lower(o) THEN 'case_only'
                ELSE 'changed' END AS kind
    FROM vals
)
SELECT period, kind, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM kinds GROUP BY 1, 2
