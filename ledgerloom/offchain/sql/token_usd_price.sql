-- Every coin's current USD price from its metadata, 1 unless stated.
WITH coin_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'coin'
),
coins AS (
    FROM coin_fetches WHERE (doc ->> '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT subject AS coin, CASE WHEN defaulted THEN 1
    ELSE (doc ->> '$.market_data.current_price.usd')::DOUBLE END AS usd_price, defaulted
FROM (
    SELECT *, NOT json_exists(doc, '$.market_data.current_price.usd')
        AND json_type(doc, '$.market_data') IS DISTINCT FROM 'NULL'
        AND json_type(doc, '$.market_data.current_price') IS DISTINCT FROM 'NULL' AS defaulted
    FROM coins
)
