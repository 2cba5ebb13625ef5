, cohort AS (
    SELECT user_pseudo_id, min(event_day) AS cohort_day FROM ev
    WHERE event_name IN (SELECT event_name FROM roles WHERE step_no = 1) AND user_pseudo_id IS NOT NULL AND event_day IS NOT NULL
    GROUP BY 1
),
active AS (SELECT DISTINCT user_pseudo_id, event_day FROM ev WHERE user_pseudo_id IS NOT NULL)
SELECT c.cohort_day, count(*) AS cohort_users,
       count(CASE WHEN EXISTS (SELECT 1 FROM active a WHERE a.user_pseudo_id = c.user_pseudo_id AND a.event_day = c.cohort_day + 1) THEN 1 END) AS day1_users,
       count(CASE WHEN EXISTS (SELECT 1 FROM active a WHERE a.user_pseudo_id = c.user_pseudo_id AND a.event_day = c.cohort_day + 7) THEN 1 END) AS day7_users
FROM cohort c GROUP BY 1
