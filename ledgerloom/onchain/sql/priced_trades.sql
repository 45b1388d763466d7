-- Every trader's purchases and sales, each with the last positive price known at its time.
WITH swaps AS (
    SELECT DISTINCT * EXCLUDE (inserted_at) FROM dex_swaps WHERE origin_from_address IS NOT NULL
),
trades AS (
    SELECT network, origin_from_address AS trader, unnest([token_out, token_in]) AS token_address, block_timestamp,
        unnest([false, true]) AS is_sale, unnest([amount_out, amount_in]) AS amount
    FROM swaps
),
prices AS (
    FROM prices_hourly WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY network, token_address, price_hour ORDER BY inserted_at DESC, price DESC) = 1
)
SELECT t.*, p.price
FROM trades t ASOF LEFT JOIN prices p
    ON p.network = t.network AND p.token_address = t.token_address AND t.block_timestamp >= p.price_hour
WHERE t.token_address IS NOT NULL AND amount > 0
