-- Daily portfolio value of every tracked holder, and its growth net of deposits and withdrawals.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-12-18', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS day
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
kept AS (
    SELECT * FROM token_transfers t
    WHERE amount_usd IS NOT NULL AND tx_hash IS NOT NULL
        AND NOT EXISTS (FROM dex_swaps s WHERE s.network = t.network AND s.tx_hash = t.tx_hash)
),
legs AS (
    SELECT *, to_address AS wallet, amount_usd AS signed, 'inflow' AS transaction_type FROM kept
        WHERE to_address IS NOT NULL
    UNION ALL
    SELECT *, from_address, 0 - amount_usd, 'outflow' FROM kept WHERE from_address IS NOT NULL
),
worth AS (
    SELECT network, user_address, day, sum(balance * price) AS worth
    FROM held JOIN closes USING (network, contract_address, day) GROUP BY ALL
),
flows AS (
    SELECT network, wallet AS user_address, block_timestamp::DATE AS day,
        sum(amount_usd) FILTER (transaction_type = 'inflow') AS came,
        sum(amount_usd) FILTER (transaction_type = 'outflow') AS went
    FROM legs GROUP BY ALL
),
panel AS (
    SELECT network, user_address, day, coalesce(worth, 0) AS value_usd, coalesce(came, 0) AS inflow_usd,
        coalesce(went, 0) AS outflow_usd
    FROM (FROM (SELECT DISTINCT network, user_address FROM balance_deltas), days)
    LEFT JOIN worth USING (network, user_address, day) LEFT JOIN flows USING (network, user_address, day)
)
SELECT *, CASE WHEN lag(value_usd) OVER w + inflow_usd > 0
    THEN (value_usd + outflow_usd) / (lag(value_usd) OVER w + inflow_usd) END AS growth
FROM panel WINDOW w AS (PARTITION BY network, user_address ORDER BY day)
