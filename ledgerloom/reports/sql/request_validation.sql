-- Check every report request, and set the invalid ones aside with a reason.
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
SELECT request_id,
    CASE
        WHEN report NOT IN ('dex_stats', 'active_addresses', 'transactions', 'token_prices', 'pool_tvl', 'wallet_flows')
            THEN 'bad_report'
        WHEN unit IS NULL THEN 'bad_freq'
        WHEN start_ts IS NULL AND report <> 'wallet_flows' THEN 'bad_start'
        WHEN address IS NULL AND report <> 'token_prices' THEN 'no_address'
        WHEN coalesce(len(tokens), 0) = 0 AND report IN ('token_prices', 'wallet_flows') THEN 'no_tokens'
        ELSE 'ok'
    END AS status,
    unit, start_ts, address, coalesce(len(tokens), 0)::INT AS token_count
FROM requests
