-- Exact daily to yearly active addresses of each token and of each whole network.
WITH units AS (
    FROM (VALUES ('h', 'hour'), ('d', 'day'), ('w', 'week'), ('m', 'month'), ('q', 'quarter'), ('y', 'year')) u(freq,
        unit)
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT freq, network, contract_address, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt,
    count(DISTINCT address) AS active_addresses,
    count(DISTINCT origin_from_address) AS senders,
    count(DISTINCT origin_to_address) AS receivers
FROM appearances, units WHERE freq <> 'h'
GROUP BY freq, network, dt, ROLLUP (contract_address)
