-- Live table of every pool's yield points, merged from overlapping history responses.
WITH charts AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM yield_responses WHERE endpoint = 'chart'
),
charted AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.data[*]') AS r,
        generate_subscripts(doc -> '$.data[*]', 1)::INT - 1 AS position
    FROM charts WHERE json_type(doc, '$.data') = 'ARRAY'
),
points AS (
    SELECT subject AS pool, position, fetched_at, response_id,
        CASE WHEN regexp_full_match(r ->> 'timestamp', '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(r ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS observed_at,
        (r ->> 'apy')::DOUBLE AS apy, (r ->> 'tvlUsd')::DOUBLE AS tvl_usd
    FROM charted
),
winners AS (
    FROM points WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pool, observed_at ORDER BY fetched_at DESC, response_id DESC,
        position DESC) = 1
)
SELECT pool, observed_at, apy, tvl_usd, fetched_at::TIMESTAMP AS fetched_at FROM winners
