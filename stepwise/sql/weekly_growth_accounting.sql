, a AS (
    SELECT DISTINCT user_pseudo_id, date_trunc('week', event_day)::DATE AS week_start
    FROM ev WHERE user_pseudo_id IS NOT NULL AND event_day IS NOT NULL
),
s AS (
    SELECT a.week_start,
           EXISTS (SELECT 1 FROM a b WHERE b.user_pseudo_id = a.user_pseudo_id AND b.week_start = a.week_start - 7) AS retained,
           EXISTS (SELECT 1 FROM a b WHERE b.user_pseudo_id = a.user_pseudo_id AND b.week_start < a.week_start)
           OR EXISTS (SELECT 1 FROM app_users u WHERE u.user_pseudo_id = a.user_pseudo_id
                      AND (first_touch_ts + INTERVAL 8 HOURS)::DATE < a.week_start) AS known
    FROM a
),
w AS (
    SELECT week_start, count(*) AS active, count(CASE WHEN NOT retained AND NOT known THEN 1 END) AS "new",
           count(CASE WHEN retained THEN 1 END) AS retained, count(CASE WHEN NOT retained AND known THEN 1 END) AS returned
    FROM s GROUP BY 1
)
SELECT w.*, (SELECT count(*) FROM a WHERE a.week_start = w.week_start - 7
             AND NOT EXISTS (SELECT 1 FROM a b WHERE b.user_pseudo_id = a.user_pseudo_id AND b.week_start = w.week_start)) AS lost
FROM w
