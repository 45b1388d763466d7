-- How each value of every economic series was revised from fetch to fetch.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM macro_responses
),
observations AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.observations[*]') AS r,
        generate_subscripts(doc -> '$.observations[*]', 1)::INT - 1 AS position
    FROM fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(r ->> 'date', '\d{4}-\d\d-\d\d')
        THEN try_cast(r ->> 'date' AS DATE) END AS obs_date,
        CASE WHEN regexp_full_match(r ->> 'value', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(r ->> 'value' AS DOUBLE)) THEN (r ->> 'value')::DOUBLE END AS value
    FROM observations
),
stated AS (
    SELECT subject AS series, obs_date, fetched_at, response_id, arg_max(value, position) AS value
    FROM typed WHERE obs_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT series, obs_date, first(value ORDER BY fetched_at, response_id) AS first_value,
    last(value ORDER BY fetched_at, response_id) AS latest_value, count(*) AS fetches,
    count(*) FILTER (value <> previous) AS revisions,
    (max(fetched_at) FILTER (value <> previous))::TIMESTAMP AS revised_at
FROM (SELECT *, lag(value) OVER (PARTITION BY series, obs_date ORDER BY fetched_at, response_id) AS previous
    FROM stated)
GROUP BY ALL
