WITH elems AS (
    SELECT event_name, event_params, unnest(range(1, len(event_params) + 1)) AS pos FROM app_events
),
e AS (
    SELECT event_name, event_params[pos].key AS key, event_params[pos].value AS v,
           len(list_filter(event_params[1:pos - 1], lambda x: x.key IS NOT DISTINCT FROM event_params[pos].key)) = 0 AS first,
           len(list_filter(event_params, lambda x: x.key IS NOT DISTINCT FROM event_params[pos].key)) > 1 AS repeats
    FROM elems
)
SELECT event_name, key,
       count(CASE WHEN first THEN 1 END) AS rows,
       count(CASE WHEN first AND repeats THEN 1 END) AS repeated,
       count(v.string_value) AS string_values, count(v.int_value) AS int_values, count(v.double_value) AS double_values,
       count(CASE WHEN v.string_value = '' THEN 1 END) AS empty_strings
FROM e GROUP BY 1, 2
