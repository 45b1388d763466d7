-- Answer all requests for a token's active addresses or transactions.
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
    FROM requests WHERE report IN ('active_addresses', 'transactions') AND address IS NOT NULL AND unit IS NOT NULL
        AND start_ts IS NOT NULL
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
),
counts AS (
    SELECT network, contract_address, unit, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt,
        count(DISTINCT address) AS addresses, count(DISTINCT tx_hash) AS hashes
    FROM appearances, units GROUP BY ALL
)
SELECT request_id, dt, coalesce(addresses, 0) AS active_addresses, coalesce(hashes, 0) AS transactions
FROM (SELECT *, address AS contract_address FROM spine) LEFT JOIN counts USING (network, contract_address, unit, dt)
