-- Answer all requests for a wallet's flows in its portfolio tokens.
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
kept AS (
    SELECT * FROM token_transfers t
    WHERE amount_usd IS NOT NULL AND tx_hash IS NOT NULL
        AND NOT EXISTS (FROM dex_swaps s WHERE s.network = t.network AND s.tx_hash = t.tx_hash)
),
legs AS (
    SELECT *, to_address AS wallet, amount_usd AS signed, 'inflow' AS transaction_type FROM kept
        WHERE to_address IS NOT NULL
    UNION ALL
    SELECT *, from_address, 0 - amount_usd, 'outflow' FROM kept WHERE from_address IS NOT NULL
)
SELECT request_id, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt, symbol, signed AS amount_usd, transaction_type
FROM requests r JOIN legs l ON l.network = r.network AND wallet = address AND list_contains(tokens, contract_address)
WHERE report = 'wallet_flows' AND unit IS NOT NULL
