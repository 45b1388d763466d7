-- Live hourly buy and sell statistics per token, ignoring redelivered swaps.
WITH swaps AS (
    SELECT DISTINCT * EXCLUDE (inserted_at) FROM dex_swaps
),
orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM swaps WHERE token_in IS NOT NULL
)
SELECT network, token_address, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buying_volume,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS selling_volume,
    count(swap_id) FILTER (side = 'buy') AS buy_orders,
    count(swap_id) FILTER (side = 'sell') AS sell_orders,
    coalesce(avg(amount) FILTER (side = 'buy'), 0) AS average_buy,
    coalesce(avg(amount) FILTER (side = 'sell'), 0) AS average_sold
FROM orders GROUP BY ALL
