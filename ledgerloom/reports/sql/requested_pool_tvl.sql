-- Answer all requests for a pool's balances and value locked.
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
        date_trunc(unit, start_ts), TIMESTAMP '2024-02-04 23:59:59', ('1 ' || unit)::INTERVAL
    )) AS dt
    FROM requests WHERE report IN ('pool_tvl') AND address IS NOT NULL AND unit IS NOT NULL AND start_ts IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY network, user_address ORDER BY usd_value_now DESC, contract_address NULLS LAST, symbol NULLS LAST
    ) AS rank
    FROM current_balances WHERE usd_value_now IS NOT NULL
),
contracts AS (
    SELECT DISTINCT network, user_address, user_address AS address, contract_address FROM ranked WHERE rank <= 2
),
symbols AS (
    SELECT DISTINCT network, user_address AS address, symbol FROM ranked WHERE rank <= 2
),
means AS (
    SELECT network, address, symbol, unit, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt, avg(current_bal) AS mean
    FROM balance_deltas JOIN contracts USING (network, user_address, contract_address), units GROUP BY ALL
),
filled AS (
    SELECT *, last_value(mean IGNORE NULLS) OVER (PARTITION BY request_id, symbol ORDER BY dt) AS current_bal
    FROM spine JOIN symbols USING (network, address) LEFT JOIN means USING (network, address, symbol, unit, dt)
)
SELECT request_id, dt, symbol, current_bal, current_bal * price AS tvl,
    sum(current_bal * price) OVER (PARTITION BY request_id, dt) AS total_tvl
FROM filled
JOIN contracts USING (network, address)
JOIN (SELECT network, token_address AS contract_address, symbol, price_hour::TIMESTAMP AS dt, price FROM prices_hourly)
    USING (network, contract_address, symbol, dt)
