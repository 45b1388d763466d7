-- Answer all requests for the mean prices of a token list.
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
)
SELECT request_id, date_trunc(unit, price_hour::TIMESTAMP) AS time_period, symbol, avg(price) AS mean_price
FROM (SELECT *, unnest(tokens) AS token_address FROM requests WHERE report = 'token_prices')
JOIN prices_hourly USING (network, token_address)
WHERE price_hour::TIMESTAMP >= date_trunc(unit, start_ts)
GROUP BY ALL
