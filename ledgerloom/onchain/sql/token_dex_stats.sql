-- Gap-filled buy and sell volume, order count and mean order size of every traded token.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-02-04 23:00', INTERVAL 1 HOUR)) AS dt
),
orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
),
grid AS (
    FROM (SELECT DISTINCT network, token_address FROM orders), hours
)
SELECT network, token_address, dt,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buying_volume,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS selling_volume,
    count(swap_id) FILTER (side = 'buy') AS buy_orders,
    count(swap_id) FILTER (side = 'sell') AS sell_orders,
    coalesce(avg(amount) FILTER (side = 'buy'), 0) AS average_buy,
    coalesce(avg(amount) FILTER (side = 'sell'), 0) AS average_sold
FROM grid LEFT JOIN (SELECT *, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt FROM orders)
    USING (network, token_address, dt)
GROUP BY ALL ORDER BY dt DESC
