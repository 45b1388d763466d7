-- Every pool that has a history, with the stablecoin flag of its last listing.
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
per_pool AS (
    FROM snapshot
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
charts AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM yield_responses WHERE endpoint = 'chart'
)
SELECT pool, stablecoin AS label
FROM (SELECT DISTINCT subject AS pool FROM charts WHERE json_type(doc, '$.data') = 'ARRAY') LEFT JOIN per_pool
    USING (pool)
