-- Gap-filled count of the distinct addresses that use each token.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-02-04 23:00', INTERVAL 1 HOUR)) AS dt
),
tokens AS (
    SELECT DISTINCT network, contract_address FROM token_transfers
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT network, contract_address, dt, count(DISTINCT address) AS active_addresses
FROM (FROM tokens, hours)
LEFT JOIN (SELECT *, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt FROM appearances)
    USING (network, contract_address, dt)
GROUP BY ALL
