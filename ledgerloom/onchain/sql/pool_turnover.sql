-- Each pool's daily USD volume against the value that it holds.
WITH days AS (
    SELECT DISTINCT block_timestamp::DATE AS day FROM dex_swaps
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
traded AS (
    SELECT network, pool_address, day, count(*) AS swaps, sum(amount_in * price) AS volume_usd
    FROM (SELECT *, token_in AS contract_address, block_timestamp::DATE AS day FROM dex_swaps)
    LEFT JOIN closes USING (network, contract_address, day) GROUP BY ALL
),
locked AS (
    SELECT network, user_address AS pool_address, day, sum(balance * price) AS tvl
    FROM held JOIN closes USING (network, contract_address, day) GROUP BY ALL
)
SELECT network, pool_address, day, swaps, volume_usd, tvl, volume_usd / nullif(tvl, 0) AS turnover
FROM traded LEFT JOIN locked USING (network, pool_address, day)
