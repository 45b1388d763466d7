-- Daily value locked across all pools of each network.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-12-18', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS day
),
pools AS (
    SELECT DISTINCT network, pool_address AS user_address FROM dex_swaps
),
closes AS (
    SELECT network, token_address AS contract_address, day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS price
    FROM prices_hourly JOIN days ON price_hour::DATE <= day
    WHERE price > 0 GROUP BY ALL
),
held AS (
    SELECT network, user_address, contract_address, day,
        first(current_bal ORDER BY block_timestamp DESC, inserted_at DESC, current_bal DESC) AS balance
    FROM balance_deltas JOIN days ON block_timestamp::DATE <= day
    WHERE contract_address IS NOT NULL AND current_bal IS NOT NULL GROUP BY ALL
),
per_pool AS (
    SELECT network, user_address, day, sum(balance * price) AS worth, count(*) - count(price) AS unpriced
    FROM held JOIN pools USING (network, user_address) LEFT JOIN closes USING (network, contract_address, day)
    WHERE balance > 0 GROUP BY ALL
)
SELECT network, day, coalesce(sum(worth), 0) AS tvl, count(worth) AS pools,
    coalesce(sum(unpriced), 0)::BIGINT AS unpriced_holdings, max(worth) / nullif(sum(worth), 0) AS top_pool_share
FROM (FROM (SELECT DISTINCT network FROM dex_swaps), days) LEFT JOIN per_pool USING (network, day)
GROUP BY ALL
