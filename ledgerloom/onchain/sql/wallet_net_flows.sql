-- Daily deposits, withdrawals and running net contribution of every wallet, in exact cents.
WITH kept AS (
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
daily AS (
    SELECT network, wallet, block_timestamp::DATE AS day,
        coalesce(sum(amount_usd::VARCHAR::DECIMAL(38, 2)) FILTER (transaction_type = 'inflow'), 0) AS inflow_usd,
        coalesce(sum(amount_usd::VARCHAR::DECIMAL(38, 2)) FILTER (transaction_type = 'outflow'), 0) AS outflow_usd
    FROM legs GROUP BY ALL
)
SELECT *, inflow_usd - outflow_usd AS net_usd,
    sum(inflow_usd - outflow_usd) OVER (PARTITION BY network, wallet ORDER BY day) AS cumulative_net_usd
FROM daily
