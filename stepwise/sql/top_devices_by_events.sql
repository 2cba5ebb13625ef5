WITH per_device AS (
    SELECT user_pseudo_id, count(*) AS events FROM app_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS INTEGER) AS rank, user_pseudo_id, events,
       events / (SELECT count(*) FROM app_events) * 100 AS share
FROM per_device ORDER BY events DESC, user_pseudo_id LIMIT 20
