, t0 AS (
    SELECT period, user_pseudo_id, min(event_timestamp) AS t0 FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 1) AND user_pseudo_id IS NOT NULL GROUP BY 1, 2
),
t1 AS (
    SELECT t0.period, t0.user_pseudo_id, t0.t0, min(s.event_timestamp) AS t1
    FROM t0 JOIN pev s ON s.period = t0.period AND s.user_pseudo_id = t0.user_pseudo_id
    WHERE s.event_name IN (SELECT event_name FROM roles WHERE step_no = 4) AND s.event_timestamp >= t0.t0
    GROUP BY 1, 2, 3
),
secs AS (SELECT period, epoch_us(t1) - epoch_us(t0) AS us FROM t1),
ranked AS (SELECT period, us / 1e6 AS seconds, row_number() OVER (PARTITION BY period ORDER BY us) AS r, count(*) OVER (PARTITION BY period) AS n FROM secs)
SELECT p.period, coalesce(max(n), 0) AS users,
       max(CASE WHEN r = ceil(0.5 * n) THEN seconds END) AS p50_seconds,
       max(CASE WHEN r = ceil(0.9 * n) THEN seconds END) AS p90_seconds
FROM periods p LEFT JOIN ranked USING (period) GROUP BY 1
