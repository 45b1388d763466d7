-- Trading volume, activity and price of every token in one daily table.
WITH orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
),
trading AS (
    SELECT network, token_address, block_timestamp::DATE AS day,
        sum(amount) FILTER (side = 'buy') AS bought, sum(amount) FILTER (side = 'sell') AS sold
    FROM orders GROUP BY ALL
),
activity AS (
    SELECT network, contract_address AS token_address, block_timestamp::DATE AS day,
        count(DISTINCT address) AS addresses, count(DISTINCT tx_hash) AS hashes
    FROM appearances GROUP BY ALL
),
pricing AS (
    SELECT network, token_address, price_hour::DATE AS day, avg(price) AS mean_price FROM prices_hourly GROUP BY ALL
)
SELECT network, token_address, day, coalesce(bought, 0) AS buying_volume, coalesce(sold, 0) AS selling_volume,
    coalesce(addresses, 0) AS active_addresses, coalesce(hashes, 0) AS transactions, mean_price,
    (coalesce(bought, 0) + coalesce(sold, 0)) * mean_price AS volume_usd,
    mean_price / nullif(previous, 0) AS price_ratio
FROM trading
FULL JOIN activity USING (network, token_address, day)
FULL JOIN pricing USING (network, token_address, day)
LEFT JOIN (SELECT network, token_address, day + 1 AS day, mean_price AS previous FROM pricing)
    USING (network, token_address, day)
