-- Each pool's daily yield above the short-term interest rate.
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
),
fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM macro_responses
),
last_fetches AS (
    FROM fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
observations AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.observations[*]') AS r,
        generate_subscripts(doc -> '$.observations[*]', 1)::INT - 1 AS position
    FROM last_fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(r ->> 'date', '\d{4}-\d\d-\d\d')
        THEN try_cast(r ->> 'date' AS DATE) END AS obs_date,
        CASE WHEN regexp_full_match(r ->> 'value', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(r ->> 'value' AS DOUBLE)) THEN (r ->> 'value')::DOUBLE END AS value
    FROM observations
),
rates AS (
    SELECT obs_date AS rate_date, arg_max(value, position) AS rate FROM typed
    WHERE subject = 'BILL3M' AND obs_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT pool, day, apy, rate_date, rate, apy - rate AS spread
FROM daily ASOF LEFT JOIN rates ON day >= rate_date
