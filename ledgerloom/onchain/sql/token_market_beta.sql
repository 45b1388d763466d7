-- Each token's sensitivity to the overall market of its network.
WITH closes AS (
    SELECT network, token_address, price_hour::DATE AS day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS close
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
returns AS (
    SELECT c.network, c.token_address, c.day, ln(c.close / p.close) AS r
    FROM closes c JOIN closes p ON p.network = c.network AND p.token_address = c.token_address AND p.day = c.day - 1
)
SELECT network, token_address, count(*) AS return_days,
    CASE WHEN count(DISTINCT m) > 1 THEN regr_intercept(r, m) END AS alpha,
    CASE WHEN count(DISTINCT m) > 1 THEN regr_slope(r, m) END AS beta,
    CASE WHEN count(DISTINCT m) > 1 AND count(DISTINCT r) > 1 THEN regr_r2(r, m) END AS r_squared
FROM returns JOIN (SELECT network, day, avg(r) AS m FROM returns GROUP BY ALL) USING (network, day)
GROUP BY ALL HAVING count(*) >= 10
