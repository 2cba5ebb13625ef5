, days AS (
    SELECT step_no, user_pseudo_id, event_day - (SELECT d FROM as_of) AS back FROM ev JOIN roles USING (event_name)
    WHERE step_no IS NOT NULL AND event_day BETWEEN (SELECT d FROM as_of) - 14 AND (SELECT d FROM as_of) - 1
),
devices AS (
    SELECT step_no, user_pseudo_id, bool_or(back < -7) AS in_a, bool_or(back >= -7) AS in_b
    FROM days WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT s.step_no, s.step, count(CASE WHEN in_a THEN 1 END) AS users_a, count(CASE WHEN in_b THEN 1 END) AS users_b,
       count(user_pseudo_id) AS users_either, count(CASE WHEN in_a AND in_b THEN 1 END) AS users_both
FROM steps s LEFT JOIN devices d USING (step_no) GROUP BY 1, 2
