-- Live daily mean and closing price per token, corrected for revisions.
WITH in_force AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price IS NOT NULL GROUP BY ALL
)
SELECT network, token_address, price_hour::DATE AS day, count(*) AS hours, avg(price) AS mean_price,
    arg_max(price, price_hour) AS close_price
FROM in_force GROUP BY ALL
