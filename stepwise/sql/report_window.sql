WITH as_of AS (
    SELECT max(try_strptime(shard_day, '%Y%m%d'))::DATE AS d
    FROM app_events WHERE regexp_full_match(shard_day, '[0-9]{8}')
),
periods AS (
    SELECT period, n_days, (SELECT d FROM as_of) - n_days AS lo, (SELECT d FROM as_of) - 1 AS hi
    FROM report_periods
),
ev AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(shard_day, '[0-9]{8}') THEN try_strptime(shard_day, '%Y%m%d')::DATE END AS shard_date,
           CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_day
    FROM app_events e
),
pev AS (
    SELECT p.period, ev.* FROM ev JOIN periods p ON ev.shard_date BETWEEN p.lo AND p.hi
),
roles AS (SELECT * FROM event_roles),
steps AS (SELECT DISTINCT step_no, step FROM event_roles WHERE step_no IS NOT NULL)
