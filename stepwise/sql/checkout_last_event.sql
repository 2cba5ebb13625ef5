, found AS (
    SELECT c.checkout_id, e.event_name, e.event_timestamp,
           row_number() OVER (PARTITION BY c.checkout_id ORDER BY e.event_timestamp DESC, e.event_name) AS r
    FROM web_checkouts c JOIN ev e ON e.user_pseudo_id = c.user_pseudo_id AND e.event_timestamp < c.checkout_ts
)
SELECT c.checkout_id, c.user_pseudo_id, c.checkout_ts, c.status, f.event_name, f.event_timestamp AS event_ts,
       (epoch_us(c.checkout_ts) - epoch_us(f.event_timestamp)) / 1e6 AS seconds
FROM web_checkouts c LEFT JOIN found f ON f.checkout_id = c.checkout_id AND f.r = 1
