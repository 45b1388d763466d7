-- Each trader's gain or loss on their swaps, at the prices of a day later.
WITH kept AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
trades AS (
    SELECT *, origin_from_address AS trader, block_timestamp + INTERVAL 24 HOUR AS marked_at FROM dex_swaps
    WHERE origin_from_address IS NOT NULL
),
marked AS (
    SELECT t.network, trader, amount_out * b.price AS bought, amount_in * s.price AS sold
    FROM trades t
    ASOF LEFT JOIN kept b ON b.network = t.network AND b.token_address = token_out AND marked_at >= b.price_hour
    ASOF LEFT JOIN kept s ON s.network = t.network AND s.token_address = token_in AND marked_at >= s.price_hour
)
SELECT network, trader, count(*) AS swaps, count(bought - sold) AS valued_swaps,
    sum(bought) FILTER (sold IS NOT NULL) AS bought_usd, sum(sold) FILTER (bought IS NOT NULL) AS sold_usd,
    sum(bought - sold) AS markout_usd
FROM marked GROUP BY ALL
