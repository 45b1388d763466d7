-- All buy and sell sizes of every token, in ascending order.
WITH orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
)
SELECT network, token_address, side, list(amount ORDER BY amount) AS sizes FROM orders WHERE amount IS NOT NULL
    GROUP BY ALL
