-- Live USD value held by every pool and tracked wallet.
WITH held AS (
    SELECT network, user_address, contract_address, max(block_number) AS last_block,
        last(current_bal ORDER BY block_number, inserted_at, current_bal) AS balance
    FROM balance_deltas WHERE current_bal IS NOT NULL GROUP BY ALL
),
newest AS (
    SELECT network, token_address AS contract_address, last(price ORDER BY price_hour, inserted_at, price) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
)
SELECT network, user_address, count(*) FILTER (balance > 0) AS holdings,
    count(*) FILTER (balance > 0 AND price IS NULL) AS unpriced_holdings,
    coalesce(sum(balance * price) FILTER (balance > 0), 0) AS value_usd, max(last_block) AS block_number
FROM held LEFT JOIN newest USING (network, contract_address) GROUP BY ALL
