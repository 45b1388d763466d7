-- Each network's daily activity across the five chain tables. Valid in both Spark SQL and DuckDB.
WITH events AS (
    SELECT network, block_timestamp AS happened_at, 'transfer' AS kind, amount_usd FROM token_transfers
    UNION ALL
    SELECT network, block_timestamp, 'swap', NULL FROM dex_swaps
    UNION ALL
    SELECT network, price_hour, 'price', NULL FROM prices_hourly
    UNION ALL
    SELECT network, block_timestamp, 'balance', NULL FROM balance_deltas
),
daily AS (
    SELECT
        network,
        CAST(happened_at AS date) AS day,
        count(*) FILTER (WHERE kind = 'transfer') AS transfers,
        coalesce(sum(amount_usd), 0) AS transferred_usd,
        count(*) FILTER (WHERE kind = 'swap') AS swaps,
        count(*) FILTER (WHERE kind = 'price') AS prices,
        count(*) FILTER (WHERE kind = 'balance') AS balance_changes
    FROM events
    GROUP BY 1, 2
),
holders AS (
    SELECT network, count(DISTINCT user_address) AS current_holders
    FROM current_balances
    WHERE current_bal > 0
    GROUP BY network
)
SELECT daily.*, coalesce(current_holders, 0) AS current_holders
FROM daily LEFT JOIN holders ON daily.network = holders.network
