-- Each network's daily transactions, active addresses, swap orders and transferred value, up to now.
WITH transfers AS (
    SELECT *, block_timestamp::DATE AS day,
        EXISTS (FROM dex_swaps s WHERE s.network = t.network AND s.tx_hash = t.tx_hash) AS swapped
    FROM token_transfers t WHERE block_timestamp <= now()
),
facts AS (
    SELECT network, day, tx_hash, origin_from_address AS address, amount_usd, swapped FROM transfers
    UNION ALL BY NAME
    SELECT network, day, origin_to_address AS address FROM transfers
    UNION ALL BY NAME
    SELECT network, block_timestamp::DATE AS day, tx_hash, swap_id FROM dex_swaps WHERE block_timestamp <= now()
)
SELECT network, day, count(DISTINCT tx_hash) AS transactions, count(DISTINCT address) AS active_addresses,
    count(swap_id) AS swap_orders, coalesce(sum(amount_usd) FILTER (swapped), 0) AS swap_usd,
    coalesce(sum(amount_usd) FILTER (NOT swapped AND tx_hash IS NOT NULL), 0) AS flow_usd
FROM facts GROUP BY ALL
