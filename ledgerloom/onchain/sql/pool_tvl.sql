-- Balance and value locked over time in the two largest holdings of every liquidity pool.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-02-04 23:00', INTERVAL 1 HOUR)) AS dt
),
pools AS (
    SELECT DISTINCT network, pool_address AS user_address FROM dex_swaps
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY network, user_address ORDER BY usd_value_now DESC, contract_address NULLS LAST, symbol NULLS LAST
    ) AS rank
    FROM current_balances WHERE usd_value_now IS NOT NULL
),
main AS (
    FROM ranked JOIN pools USING (network, user_address) WHERE rank <= 2
),
contracts AS (
    SELECT DISTINCT network, user_address, contract_address FROM main
),
means AS (
    SELECT network, user_address, symbol, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt, avg(current_bal) AS mean
    FROM balance_deltas JOIN contracts USING (network, user_address, contract_address) GROUP BY ALL
),
filled AS (
    SELECT *, last_value(mean IGNORE NULLS) OVER (PARTITION BY network, user_address, symbol ORDER BY dt) AS current_bal
    FROM (FROM (SELECT DISTINCT network, user_address, symbol FROM main), hours)
    LEFT JOIN means USING (network, user_address, symbol, dt)
)
SELECT network, user_address AS pool_address, dt, symbol, current_bal, current_bal * price AS tvl,
    sum(current_bal * price) OVER (PARTITION BY network, user_address, dt) AS total_tvl
FROM filled
JOIN contracts USING (network, user_address)
JOIN (SELECT network, token_address AS contract_address, symbol, price_hour::TIMESTAMP AS dt, price FROM prices_hourly)
    USING (network, contract_address, symbol, dt)
ORDER BY dt DESC
