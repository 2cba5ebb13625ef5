SELECT DISTINCT period, user_pseudo_id FROM pev
WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'upgrade_click')
