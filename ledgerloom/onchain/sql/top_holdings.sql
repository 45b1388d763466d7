-- The most valuable holdings of every address, with their share of its portfolio.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY network, user_address ORDER BY usd_value_now DESC, contract_address NULLS LAST, symbol NULLS LAST
    ) AS rank
    FROM current_balances WHERE usd_value_now IS NOT NULL
)
SELECT network, user_address, rank::INT AS rank, contract_address, symbol, usd_value_now,
    usd_value_now / nullif(sum(usd_value_now) OVER (PARTITION BY network, user_address), 0) AS share
FROM ranked QUALIFY rank <= 2
