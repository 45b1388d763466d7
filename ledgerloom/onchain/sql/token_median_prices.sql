-- Daily median, mean, low and high price of every token contract.
WITH in_force AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price IS NOT NULL GROUP BY ALL
)
SELECT network, token_address, price_hour::DATE AS day, count(*) AS hours, median(price) AS median_price,
    avg(price) AS mean_price, min(price) AS low, max(price) AS high
FROM in_force GROUP BY ALL
