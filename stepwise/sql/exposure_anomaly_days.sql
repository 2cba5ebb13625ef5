, daily AS (
    SELECT event_day, count(DISTINCT CASE WHEN r.step_no = 1 THEN user_pseudo_id END) AS users
    FROM ev JOIN roles r USING (event_name) WHERE r.step_no IS NOT NULL AND event_day IS NOT NULL GROUP BY 1
),
base AS (
    SELECT d.event_day, d.users,
           (SELECT count(*) FROM daily b WHERE b.event_day BETWEEN d.event_day - 14 AND d.event_day - 1) AS n,
           (SELECT avg(b.users) FROM daily b WHERE b.event_day BETWEEN d.event_day - 14 AND d.event_day - 1) AS m,
           (SELECT stddev_pop(b.users) FROM daily b WHERE b.event_day BETWEEN d.event_day - 14 AND d.event_day - 1) AS sd
    FROM daily d
),
x AS (
    SELECT event_day, users, CASE WHEN n >= 7 THEN m END AS baseline_mean, CASE WHEN n >= 7 THEN sd END AS baseline_stddev FROM base
)
SELECT *, CASE WHEN baseline_stddev > 0 THEN (users - baseline_mean) / baseline_stddev END AS z,
       coalesce(abs(CASE WHEN baseline_stddev > 0 THEN (users - baseline_mean) / baseline_stddev END) > 3, false) AS anomaly
FROM x
