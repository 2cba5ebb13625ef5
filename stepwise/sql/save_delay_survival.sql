, t0 AS (
    SELECT user_pseudo_id, min(event_timestamp) AS t0 FROM ev
    WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 1) AND user_pseudo_id IS NOT NULL GROUP BY 1
),
t1 AS (
    SELECT t0.user_pseudo_id, min(event_timestamp) AS t1 FROM t0 JOIN ev s USING (user_pseudo_id)
    WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 4) AND event_timestamp >= t0.t0 GROUP BY 1
),
spans AS (
    SELECT (epoch_us(coalesce(t1, (SELECT max(event_timestamp) FROM ev))) - epoch_us(t0)) // 3600000000 AS hour, t1 IS NOT NULL AS saved
    FROM t0 LEFT JOIN t1 USING (user_pseudo_id)
),
saves AS (
    SELECT hour, (SELECT count(*) FROM spans b WHERE b.hour >= a.hour) AS at_risk, count(*) AS saved FROM spans a WHERE saved GROUP BY hour
)
SELECT hour, at_risk, saved, (SELECT product(1 - b.saved / b.at_risk) FROM saves b WHERE b.hour <= a.hour) AS share_waiting FROM saves a
