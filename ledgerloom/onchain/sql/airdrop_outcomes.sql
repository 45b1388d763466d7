-- Transactions that pay a token to five or more addresses, and whether those sold, moved or held it within a week.
WITH moves AS (
    SELECT DISTINCT * EXCLUDE (amount_usd, inserted_at) FROM token_transfers
    WHERE amount > 0 AND tx_hash IS NOT NULL AND from_address != to_address
),
airdrops AS (
    SELECT network, contract_address, tx_hash, from_address AS sender, min(block_timestamp) AS dropped_at,
        sum(amount) AS total_amount, list(DISTINCT to_address) AS addresses
    FROM moves GROUP BY ALL HAVING count(DISTINCT to_address) >= 5
),
recipients AS (
    SELECT r.*,
        NOT EXISTS (
            FROM moves m WHERE m.network = r.network AND m.contract_address = r.contract_address
                AND m.to_address = r.address AND m.block_timestamp < r.dropped_at
        ) AS is_new,
        EXISTS (
            FROM moves m WHERE m.network = r.network AND m.contract_address = r.contract_address
                AND m.from_address = r.address
                AND m.block_timestamp > r.dropped_at AND m.block_timestamp <= r.dropped_at + INTERVAL 168 HOURS
        ) AS has_sent,
        (
            SELECT min(s.block_timestamp) FROM dex_swaps s
            WHERE s.network = r.network AND s.token_in = r.contract_address AND s.origin_from_address = r.address
                AND s.amount_in > 0
                AND s.block_timestamp > r.dropped_at AND s.block_timestamp <= r.dropped_at + INTERVAL 168 HOURS
        ) AS sold_at
    FROM (SELECT * EXCLUDE (addresses), unnest(addresses) AS address FROM airdrops) r
)
SELECT network, contract_address, tx_hash, sender, dropped_at, any_value(total_amount) AS total_amount,
    count(*) AS recipients, count(*) FILTER (is_new) AS new_recipients, count(sold_at) AS sold,
    count(*) FILTER (sold_at IS NULL AND has_sent) AS moved, count(*) FILTER (sold_at IS NULL AND NOT has_sent) AS held,
    median((epoch_us(sold_at) - epoch_us(dropped_at)) / 1e6) AS median_sale_seconds
FROM recipients GROUP BY ALL
