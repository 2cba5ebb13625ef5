, counts AS (
    SELECT pev.period, pev.event_name, count(*) AS events, count(DISTINCT pev.user_pseudo_id) AS users
    FROM pev WHERE pev.event_name IN (SELECT event_name FROM roles WHERE role IN ('entry_a', 'entry_b'))
    GROUP BY 1, 2
)
SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY users DESC, event_name) AS INTEGER) AS rank,
       event_name, events, users
FROM counts
