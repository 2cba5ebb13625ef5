, per_device AS (
    SELECT period, user_pseudo_id, count(*) AS saves FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 4) AND user_pseudo_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT period, saves, count(*) AS users FROM per_device GROUP BY 1, 2
