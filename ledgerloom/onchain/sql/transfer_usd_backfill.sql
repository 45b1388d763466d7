-- USD values, at the last known price, for the transfers that came without one.
WITH kept AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
)
SELECT t.network, tx_hash, event_index, contract_address, block_timestamp::TIMESTAMP AS block_timestamp,
    price_hour::TIMESTAMP AS price_hour, amount * price AS filled_usd
FROM token_transfers t
ASOF LEFT JOIN kept k ON k.network = t.network AND token_address = contract_address
    AND t.block_timestamp >= k.price_hour
WHERE amount_usd IS NULL AND amount IS NOT NULL
