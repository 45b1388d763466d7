-- Signed USD inflows and outflows of every wallet, without the transactions that contain a swap.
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
)
SELECT network, wallet, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt, contract_address, symbol,
    signed AS amount_usd, transaction_type
FROM legs ORDER BY dt
