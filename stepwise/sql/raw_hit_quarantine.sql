WITH h AS (
    SELECT hit_id, received_ts, stream_id, body, json_valid(body) AND body IS NOT NULL AND trim(body) <> '' AS ok FROM raw_hits
),
j AS (SELECT *, CASE WHEN ok THEN CAST(body AS JSON) END AS js FROM h),
r AS (
    SELECT hit_id, received_ts, stream_id,
           CASE WHEN NOT ok THEN 'not_json'
                WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(js, '$.client_event_id') <> 'VARCHAR' OR js ->> '$.client_event_id' = '', true) THEN 'no_client_event_id'
                WHEN coalesce(json_type(js, '$.event_name') <> 'VARCHAR' OR js ->> '$.event_name' = '', true) THEN 'no_event_name'
                WHEN coalesce(json_type(js, '$.event_timestamp_us') NOT IN ('BIGINT', 'UBIGINT')
                              OR TRY_CAST(js ->> '$.event_timestamp_us' AS HUGEINT) < 1000000000000000, true) THEN 'bad_timestamp'
           END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
