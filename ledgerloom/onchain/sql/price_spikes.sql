-- Hourly prices that lie far from those around them, and so distort means and valuations.
WITH kept AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
)
SELECT network, token_address, price_hour::TIMESTAMP AS price_hour, price,
    median(price) OVER around AS usual_price, price / median(price) OVER around AS ratio
FROM kept
WINDOW around AS (
    PARTITION BY network, token_address ORDER BY price_hour
    RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
)
QUALIFY price >= 2 * usual_price OR usual_price >= 2 * price
