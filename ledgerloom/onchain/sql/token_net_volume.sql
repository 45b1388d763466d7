-- Each token's daily trading volume, without what routers merely passed through it.
WITH orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
),
per_transaction AS (
    SELECT network, token_address, block_timestamp::DATE AS day, tx_hash,
        coalesce(sum(amount) FILTER (side = 'buy'), 0) AS bought,
        coalesce(sum(amount) FILTER (side = 'sell'), 0) AS sold
    FROM orders GROUP BY ALL
)
SELECT network, token_address, day, sum(bought - routed) AS net_buying_volume,
    sum(sold - routed) AS net_selling_volume, sum(routed) AS routed_volume
FROM (
    SELECT *, CASE WHEN tx_hash IS NOT NULL AND bought > 0 AND sold > 0 THEN least(bought, sold) ELSE 0 END AS routed
    FROM per_transaction
)
GROUP BY ALL
