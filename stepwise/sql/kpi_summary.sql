, users_of AS (
    SELECT period,
           count(DISTINCT CASE WHEN r.step_no = 1 THEN user_pseudo_id END) AS exposure_users,
           count(DISTINCT CASE WHEN r.role = 'save' THEN user_pseudo_id END) AS save_users,
           count(CASE WHEN r.role = 'save' THEN 1 END) AS save_events,
           count(DISTINCT CASE WHEN r.role = 'use' THEN user_pseudo_id END) AS use_users,
           count(CASE WHEN r.role = 'use' THEN 1 END) AS use_events
    FROM pev JOIN roles r USING (event_name) GROUP BY 1
),
clickers AS (
    SELECT DISTINCT period, user_pseudo_id FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'upgrade_click')
),
payers AS (
    SELECT DISTINCT period, user_pseudo_id FROM pev
    WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'paid') AND user_pseudo_id IS NOT NULL
),
upgrade AS (
    SELECT c.period, count(*) AS upgrade_click_users, count(p.user_pseudo_id) AS upgrade_and_paid_users
    FROM clickers c LEFT JOIN payers p ON p.period = c.period AND p.user_pseudo_id = c.user_pseudo_id
    GROUP BY 1
),
filled AS (
    SELECT p.period,
           coalesce(u.exposure_users, 0) AS exposure_users, coalesce(u.save_users, 0) AS save_users,
           coalesce(u.save_events, 0) AS save_events, coalesce(u.use_users, 0) AS use_users,
           coalesce(u.use_events, 0) AS use_events,
           coalesce(g.upgrade_click_users, 0) AS upgrade_click_users,
           coalesce(g.upgrade_and_paid_users, 0) AS upgrade_and_paid_users
    FROM periods p LEFT JOIN users_of u USING (period) LEFT JOIN upgrade g USING (period)
)
SELECT period, exposure_users, save_users,
       CAST(printf('%.2f', save_users / greatest(exposure_users, 1) * 100) AS DOUBLE) AS completion_rate,
       save_events, use_users, use_events,
       CAST(printf('%.2f', use_users / greatest(save_users, 1) * 100) AS DOUBLE) AS user_rate,
       CAST(printf('%.2f', use_events / greatest(save_events, 1) * 100) AS DOUBLE) AS count_rate,
       upgrade_click_users, upgrade_and_paid_users,
       CAST(printf('%.2f', upgrade_and_paid_users / greatest(upgrade_click_users, 1) * 100) AS DOUBLE) AS upgrade_rate
FROM filled
