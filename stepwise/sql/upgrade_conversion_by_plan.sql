, clickers AS (
    SELECT DISTINCT period, user_pseudo_id FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'upgrade_click') AND user_pseudo_id IS NOT NULL
),
payers AS (
    SELECT DISTINCT period, user_pseudo_id FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'paid') AND user_pseudo_id IS NOT NULL
),
x AS (
    SELECT c.period, coalesce(u.plan, 'unknown') AS plan, c.user_pseudo_id, p.user_pseudo_id IS NOT NULL AS paid
    FROM clickers c LEFT JOIN payers p USING (period, user_pseudo_id) LEFT JOIN app_users u USING (user_pseudo_id)
),
counts AS (SELECT period, plan, count(*) AS cohort_users, count(CASE WHEN paid THEN 1 END) AS converted_users FROM x GROUP BY 1, 2)
SELECT period, plan, cohort_users, converted_users,
       CAST(printf('%.2f', converted_users / greatest(cohort_users, 1) * 100) AS DOUBLE) AS rate
FROM counts
