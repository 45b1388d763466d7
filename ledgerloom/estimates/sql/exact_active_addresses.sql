-- The exact number of active addresses per token and day, week and month.
WITH appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT freq, network, contract_address, date_trunc(unit, block_timestamp::TIMESTAMP) AS dt,
    count(DISTINCT address) AS active
FROM appearances, (VALUES ('d', 'day'), ('w', 'week'), ('m', 'month')) units(freq, unit) GROUP BY ALL
