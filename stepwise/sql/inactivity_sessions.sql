WITH rows_ AS (
    SELECT user_pseudo_id, event_timestamp,
           lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS prev
    FROM app_events WHERE user_pseudo_id IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS start
    FROM rows_
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT user_pseudo_id, CAST(session_no AS INTEGER) AS session_no, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
       count(*) AS events
FROM numbered GROUP BY 1, 2
