SELECT event_day, r.step_no, r2.step, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM ev JOIN roles r USING (event_name) JOIN steps r2 ON r2.step_no = r.step_no
WHERE r.step_no IS NOT NULL AND event_day IS NOT NULL GROUP BY 1, 2, 3
