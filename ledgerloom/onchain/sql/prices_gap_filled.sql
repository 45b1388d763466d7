-- A complete hourly price series for every token, showing how stale each carried price is.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-02-04 23:00', INTERVAL 1 HOUR)) AS dt
),
kept AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
)
SELECT g.network, g.token_address, dt, price, date_diff('hour', price_hour::TIMESTAMP, dt)::INT AS age_hours
FROM (FROM (SELECT DISTINCT network, token_address FROM kept), hours) g
ASOF LEFT JOIN kept k ON k.network = g.network AND k.token_address = g.token_address AND dt >= price_hour::TIMESTAMP
