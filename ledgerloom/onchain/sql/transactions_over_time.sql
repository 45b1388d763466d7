-- Gap-filled count of the transactions that move each token.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-02-04 23:00', INTERVAL 1 HOUR)) AS dt
),
tokens AS (
    SELECT DISTINCT network, contract_address FROM token_transfers
),
counts AS (
    SELECT network, contract_address, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt,
        count(DISTINCT origin_from_address) AS senders, count(DISTINCT origin_to_address) AS receivers,
        count(DISTINCT tx_hash) AS hashes
    FROM token_transfers GROUP BY ALL
)
SELECT network, contract_address, dt,
    coalesce(len(list_distinct([senders, receivers])), 0) AS distinct_side_counts,
    coalesce(hashes, 0) AS transactions
FROM (FROM tokens, hours) LEFT JOIN counts USING (network, contract_address, dt)
