-- Bring the holdings snapshot up to date with the balance changes, and revalue it at the newest prices.
WITH candidates AS (
    SELECT *, 'change' AS source FROM balance_deltas
    UNION ALL BY NAME
    SELECT *, 'snapshot' AS source FROM current_balances
),
newest AS (
    SELECT network, token_address AS contract_address, last(price ORDER BY price_hour, inserted_at, price) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
)
SELECT network, user_address, contract_address, block_number, current_bal, source, current_bal * price AS usd_value_now
FROM candidates LEFT JOIN newest USING (network, contract_address)
WHERE current_bal IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY network, user_address, contract_address ORDER BY block_number DESC, source, inserted_at DESC,
        current_bal DESC
) = 1
