-- How closely the prices of the two tokens of every traded pair move together.
WITH pairs AS (
    SELECT DISTINCT network, least(token_in, token_out) AS token_a, greatest(token_in, token_out) AS token_b
    FROM dex_swaps WHERE token_in <> token_out
),
closes AS (
    SELECT network, token_address, price_hour::DATE AS day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS close
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
returns AS (
    SELECT c.network, c.token_address, c.day, ln(c.close / p.close) AS r
    FROM closes c JOIN closes p ON p.network = c.network AND p.token_address = c.token_address AND p.day = c.day - 1
)
SELECT network, token_a, token_b, count(b) AS shared_days,
    CASE WHEN count(b) >= 3 AND count(DISTINCT a) FILTER (b IS NOT NULL) > 1 AND count(DISTINCT b) > 1
        THEN corr(a, b) END AS correlation
FROM pairs
LEFT JOIN (SELECT network, token_address AS token_a, day, r AS a FROM returns) USING (network, token_a)
LEFT JOIN (SELECT network, token_address AS token_b, day, r AS b FROM returns) USING (network, token_b, day)
GROUP BY ALL
