-- What providing liquidity to each traded pair lost against holding its tokens.
WITH pairs AS (
    SELECT DISTINCT network, least(token_in, token_out) AS token_a, greatest(token_in, token_out) AS token_b
    FROM dex_swaps WHERE token_in <> token_out
),
closes AS (
    SELECT network, token_address, price_hour::DATE AS day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS close
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
grown AS (
    SELECT network, token_a, token_b, day, a / first(a) OVER w AS growth_a, b / first(b) OVER w AS growth_b
    FROM pairs
    JOIN (SELECT network, token_address AS token_a, day, close AS a FROM closes) USING (network, token_a)
    JOIN (SELECT network, token_address AS token_b, day, close AS b FROM closes) USING (network, token_b, day)
    WINDOW w AS (PARTITION BY network, token_a, token_b ORDER BY day)
)
SELECT network, token_a, token_b, min(day) AS first_day, max(day) AS last_day,
    arg_max(loss, day) AS final_loss, max(loss) AS worst_loss
FROM (SELECT *, 1 - sqrt(growth_a * growth_b) / ((growth_a + growth_b) / 2) AS loss FROM grown)
GROUP BY ALL
