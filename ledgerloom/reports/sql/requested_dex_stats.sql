-- Answer all requests for a token's trading statistics.
WITH units AS (
    FROM (VALUES ('h', 'hour'), ('d', 'day'), ('w', 'week'), ('m', 'month'), ('q', 'quarter'), ('y', 'year')) u(freq,
        unit)
),
requests AS (
    SELECT request_id, report, network, lower(address) AS address, unit,
        list_distinct([lower(token) FOR token IN token_addresses]) AS tokens,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS start_ts
    FROM report_requests r LEFT JOIN units u ON u.freq = lower(coalesce(r.freq, 'h'))
),
spine AS (
    SELECT request_id, network, address, unit, unnest(generate_series(
        date_trunc(unit, start_ts), greatest(start_ts, TIMESTAMP '2024-02-04 23:59:59'), ('1 ' || unit)::INTERVAL
    )) AS dt
    FROM requests WHERE report IN ('dex_stats') AND address IS NOT NULL AND unit IS NOT NULL AND start_ts IS NOT NULL
),
orders AS (
    SELECT *, 'buy' AS side, token_out AS token_address, amount_out AS amount FROM dex_swaps WHERE token_out IS NOT NULL
    UNION ALL
    SELECT *, 'sell', token_in, amount_in FROM dex_swaps WHERE token_in IS NOT NULL
)
SELECT request_id, dt,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS buying_volume,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS selling_volume,
    count(swap_id) FILTER (side = 'buy') AS buy_orders,
    count(swap_id) FILTER (side = 'sell') AS sell_orders,
    coalesce(avg(amount) FILTER (side = 'buy'), 0) AS average_buy,
    coalesce(avg(amount) FILTER (side = 'sell'), 0) AS average_sold
FROM spine
LEFT JOIN (SELECT *, token_address AS address, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt FROM orders, units)
    USING (network, address, unit, dt)
GROUP BY ALL
