-- Fold the daily listings into a history of each pool's project, symbol and stablecoin flag.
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
islands AS (
    SELECT *, fetched_at::DATE AS day, row_number() OVER (PARTITION BY pool ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY pool, project, symbol, stablecoin ORDER BY fetched_at) AS island
    FROM per_day
)
SELECT pool, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY pool ORDER BY min(day)) AS valid_to,
    project, symbol, stablecoin, count(*) AS days_seen
FROM islands GROUP BY pool, project, symbol, stablecoin, island
