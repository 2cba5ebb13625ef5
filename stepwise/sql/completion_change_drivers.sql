, weeks AS (
    SELECT CASE WHEN shard_date >= (SELECT d FROM as_of) - 7 THEN 1 ELSE 0 END AS w, ev.user_pseudo_id, r.step_no
    FROM ev JOIN roles r USING (event_name)
    WHERE shard_date BETWEEN (SELECT d FROM as_of) - 14 AND (SELECT d FROM as_of) - 1
      AND step_no IN (1, 4) AND user_pseudo_id IS NOT NULL
    GROUP BY ALL
),
m AS (
    SELECT u.platform, u.geo_country,
           count(CASE WHEN w = 0 AND step_no = 1 THEN 1 END) AS e0, count(CASE WHEN w = 0 AND step_no = 4 THEN 1 END) AS s0,
           count(CASE WHEN w = 1 AND step_no = 1 THEN 1 END) AS e1, count(CASE WHEN w = 1 AND step_no = 4 THEN 1 END) AS s1
    FROM weeks LEFT JOIN app_users u USING (user_pseudo_id) GROUP BY 1, 2
),
t AS (SELECT nullif(sum(e0), 0)::DOUBLE AS te0, sum(s0)::DOUBLE AS ts0, nullif(sum(e1), 0)::DOUBLE AS te1 FROM m),
f AS (
    SELECT m.*, e1 / te1 - e0 / te0 AS grown, s1 / te1 - s0 / te0 - ts0 / te0 * (e1 / te1 - e0 / te0) AS effect, ts0 / te0 AS r0,
           te0 * te1 AS known
    FROM m, t
),
g AS (SELECT *, CASE WHEN known IS NULL THEN NULL WHEN e0 = 0 THEN 0 ELSE grown * (s0 / e0 - r0) END AS size FROM f)
SELECT platform, geo_country, e0 AS exposure_users_0, s0 AS save_users_0, e1 AS exposure_users_1, s1 AS save_users_1,
       round(100 * size, 4) AS size_effect, round(100 * (effect - size), 4) AS rate_effect, round(100 * effect, 4) AS effect
FROM g
