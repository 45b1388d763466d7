-- Live hourly active addresses per token, with a day's allowance for late rows.
WITH appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT network, contract_address, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt,
    count(DISTINCT address) AS active_addresses
FROM appearances WHERE inserted_at <= block_timestamp + INTERVAL 24 HOUR GROUP BY ALL
