-- Annualized volatility, worst drawdown and growth of every token.
WITH closes AS (
    SELECT network, token_address, price_hour::DATE AS day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS close
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
returns AS (
    SELECT c.network, c.token_address, c.day, ln(c.close / p.close) AS r
    FROM closes c JOIN closes p ON p.network = c.network AND p.token_address = c.token_address AND p.day = c.day - 1
)
SELECT network, token_address, count(*) AS days, count(r) AS return_days, stddev_samp(r) * sqrt(365) AS volatility,
    max(1 - close / peak) AS max_drawdown, arg_max(close, day) / arg_min(close, day) AS growth
FROM (SELECT *, max(close) OVER (PARTITION BY network, token_address ORDER BY day) AS peak FROM closes)
LEFT JOIN returns USING (network, token_address, day) GROUP BY ALL
