-- How many recorded balance changes of each holding its transfers fail to explain.
WITH balances AS (
    SELECT network, user_address, contract_address, block_number,
        first(current_bal ORDER BY inserted_at DESC, current_bal DESC) AS later
    FROM balance_deltas WHERE contract_address IS NOT NULL AND current_bal IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(later) OVER w AS earlier, lag(block_number) OVER w AS earlier_block
    FROM balances WINDOW w AS (PARTITION BY network, user_address, contract_address ORDER BY block_number)
    QUALIFY earlier IS NOT NULL
),
transfers AS (
    SELECT DISTINCT * EXCLUDE (amount_usd, inserted_at) FROM token_transfers WHERE amount IS NOT NULL
),
moves AS (
    SELECT network, contract_address, block_number, to_address AS holder, amount AS came, 0 AS went FROM transfers
    UNION ALL
    SELECT network, contract_address, block_number, from_address, 0, amount FROM transfers
),
explained AS (
    SELECT s.*, coalesce(sum(came), 0) AS received, coalesce(sum(went), 0) AS sent
    FROM steps s LEFT JOIN moves m ON m.network = s.network AND m.contract_address = s.contract_address
        AND m.holder = s.user_address AND m.block_number > s.earlier_block AND m.block_number <= s.block_number
    GROUP BY ALL
)
SELECT network, user_address, contract_address, count(*) AS steps, count(*) FILTER (broken) AS broken_steps,
    min(block_number) FILTER (broken) AS first_broken_block
FROM (
    SELECT *, abs((later - earlier) - (received - sent))
        > 1e-6 * greatest(abs(later), abs(earlier), abs(received), abs(sent)) AS broken
    FROM explained
)
GROUP BY ALL
