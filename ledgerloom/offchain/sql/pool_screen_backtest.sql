-- What the pools picked by each day's screen yielded over the following week.
WITH listings AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM yield_responses WHERE endpoint = 'pools'
),
listed AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.data[*]') AS r,
        generate_subscripts(doc -> '$.data[*]', 1)::INT - 1 AS position
    FROM listings WHERE json_type(doc, '$.data') = 'ARRAY'
),
snapshot AS (
    SELECT response_id, position, fetched_at::TIMESTAMP AS fetched_at, r ->> 'pool' AS pool, r ->> 'chain' AS chain,
        r ->> 'project' AS project, r ->> 'symbol' AS symbol, (r ->> 'tvlUsd')::DOUBLE AS tvl_usd,
        (r ->> 'apy')::DOUBLE AS apy,
        (r ->> 'apyPct7D')::DOUBLE AS apy_pct_7d, (r ->> 'volumeUsd7d')::DOUBLE AS volume_usd_7d,
        (r ->> 'stablecoin')::BOOLEAN AS stablecoin
    FROM listed
),
per_day AS (
    FROM snapshot WHERE pool IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pool, fetched_at::DATE ORDER BY fetched_at DESC, response_id DESC,
        position DESC) = 1
),
picks AS (
    SELECT *, fetched_at::DATE AS day,
        row_number() OVER (PARTITION BY fetched_at::DATE ORDER BY apy_pct_7d DESC NULLS LAST, pool)::INT AS rank
    FROM per_day WHERE stablecoin AND volume_usd_7d > 1000000 QUALIFY rank <= 5
),
charts AS (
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
)
SELECT day, rank, k.pool, k.apy AS listed_apy, count(p.apy) AS observations, avg(p.apy) AS realized_apy
FROM picks k LEFT JOIN points p ON p.pool = k.pool AND observed_at::DATE BETWEEN day + 1 AND day + 7
GROUP BY ALL
