-- Every episode in which a dollar stablecoin lost its peg, with its depth, its recovery and the trading during it.
WITH kept AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
stablecoins AS (
    SELECT network, token_address FROM kept GROUP BY ALL
    HAVING count(*) >= 24 AND 5 * count(*) FILTER (price < 0.99 OR price > 1.01) <= count(*)
),
off_peg AS (
    SELECT o.*, (
        SELECT min(r.price_hour) FROM kept r
        WHERE r.network = o.network AND r.token_address = o.token_address AND r.price_hour > o.price_hour
            AND r.price BETWEEN 0.995 AND 1.005
    ) AS recovered_at
    FROM kept o SEMI JOIN stablecoins USING (network, token_address) WHERE price < 0.99 OR price > 1.01
),
episodes AS (
    SELECT network, token_address, min(price_hour) AS started_at, recovered_at FROM off_peg GROUP BY ALL
)
SELECT e.*, p.*, coalesce(s.sold, 0) AS selling_volume, coalesce(s.bought, 0) AS buying_volume
FROM episodes e,
LATERAL (
    SELECT count(*) AS observations, min(price) AS low_price, max(price) AS high_price FROM kept k
    WHERE k.network = e.network AND k.token_address = e.token_address
        AND price_hour >= started_at AND (recovered_at IS NULL OR price_hour < recovered_at)
) p,
LATERAL (
    SELECT sum(if(token_in = e.token_address, amount_in, NULL)) AS sold,
        sum(if(token_out = e.token_address, amount_out, NULL)) AS bought
    FROM dex_swaps d
    WHERE d.network = e.network
        AND block_timestamp >= started_at AND (recovered_at IS NULL OR block_timestamp < recovered_at)
) s
