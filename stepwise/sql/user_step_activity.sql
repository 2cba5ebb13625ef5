SELECT period, user_pseudo_id,
       count(CASE WHEN r.step_no = 1 THEN 1 END) AS exposure,
       count(CASE WHEN r.step_no = 2 THEN 1 END) AS "add",
       count(CASE WHEN r.step_no = 3 THEN 1 END) AS preview,
       count(CASE WHEN r.step_no = 4 THEN 1 END) AS save,
       count(CASE WHEN r.step_no = 5 THEN 1 END) AS "exit"
FROM pev JOIN roles r USING (event_name)
WHERE r.step_no IS NOT NULL AND user_pseudo_id IS NOT NULL
GROUP BY 1, 2
