-- Keep daily trading statistics current as swaps load, correcting earlier days for late ones.
WITH orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
)
SELECT network, token_address, block_timestamp::DATE AS day,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buying_volume,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS selling_volume,
    count(swap_id) FILTER (side = 'buy') AS buy_orders,
    count(swap_id) FILTER (side = 'sell') AS sell_orders,
    coalesce(avg(amount) FILTER (side = 'buy'), 0) AS average_buy,
    coalesce(avg(amount) FILTER (side = 'sell'), 0) AS average_sold,
    max(inserted_at)::DATE AS last_load
FROM orders GROUP BY ALL
