, rows_ AS (
    SELECT period, event_timestamp,
           list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS tx,
           list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
           list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS value,
           event_value_usd AS usd
    FROM pev WHERE event_name IN (SELECT event_name FROM roles WHERE role = 'paid')
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY period, tx ORDER BY event_timestamp, currency NULLS FIRST, value NULLS FIRST, usd NULLS FIRST) AS r
        FROM rows_ WHERE tx IS NOT NULL
    ) WHERE r = 1
)
SELECT period, currency, count(*) AS transactions, sum(value) AS value_sum, sum(usd) AS usd_sum
FROM firsts GROUP BY 1, 2
