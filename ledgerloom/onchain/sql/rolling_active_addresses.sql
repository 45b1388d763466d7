-- Daily, trailing seven-day, first-time and cumulative active addresses of every token.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-12-18', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS day
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT network, contract_address, day,
    count(DISTINCT address) FILTER (seen = day) AS active_1d,
    count(DISTINCT address) FILTER (seen BETWEEN day - 6 AND day) AS active_7d,
    count(DISTINCT address) FILTER (seen <= day) - count(DISTINCT address) FILTER (seen < day) AS new_addresses,
    count(DISTINCT address) FILTER (seen <= day) AS total_addresses
FROM (SELECT DISTINCT network, contract_address, address, block_timestamp::DATE AS seen FROM appearances), days
GROUP BY network, contract_address, day
