-- The days to forecast, each with its yield and the previous day's.
WITH charts AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM yield_responses WHERE endpoint = 'chart'
),
last_charts AS (
    FROM charts WHERE json_type(doc, '$.data') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
charted AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.data[*]') AS r,
        generate_subscripts(doc -> '$.data[*]', 1)::INT - 1 AS position
    FROM last_charts WHERE json_type(doc, '$.data') = 'ARRAY'
),
points AS (
    SELECT subject AS pool, position, fetched_at, response_id,
        CASE WHEN regexp_full_match(r ->> 'timestamp', '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(r ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS observed_at,
        (r ->> 'apy')::DOUBLE AS apy, (r ->> 'tvlUsd')::DOUBLE AS tvl_usd
    FROM charted
),
daily AS (
    SELECT pool, observed_at::DATE AS day, avg(apy) AS apy FROM points
    WHERE observed_at IS NOT NULL AND apy IS NOT NULL GROUP BY ALL
)
SELECT d.pool, d.day, d.apy AS actual_apy, p.apy AS previous_apy
FROM daily d JOIN daily p ON p.pool = d.pool AND p.day = d.day - 1
WHERE d.day >= DATE '2024-01-22'
