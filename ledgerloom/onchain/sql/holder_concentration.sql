-- How concentrated the ownership of each token is.
WITH holders AS (
    SELECT network, contract_address, user_address,
        first(current_bal ORDER BY block_number DESC, current_bal DESC) AS balance
    FROM current_balances WHERE contract_address IS NOT NULL AND current_bal IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER richest AS place, sum(balance) OVER richest AS running,
        sum(balance) OVER (PARTITION BY network, contract_address) AS total
    FROM holders WHERE balance > 0
    WINDOW richest AS (PARTITION BY network, contract_address ORDER BY balance DESC, user_address)
)
SELECT network, contract_address, count(*) AS holders, sum(balance) AS total_balance,
    sum(balance) FILTER (place <= 10) / sum(balance) AS top_ten_share, sum((balance / total) ^ 2) AS hhi,
    min(place) FILTER (running > total / 2) AS majority_holders
FROM ranked GROUP BY ALL
