-- The non-swap transfers that bring a token back to its sender within a week, directly or through a third address.
WITH flows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, epoch_us(block_timestamp) AS t
    FROM (
        SELECT DISTINCT network, contract_address, tx_hash, event_index, block_timestamp, from_address, to_address, amount
        FROM token_transfers ANTI JOIN dex_swaps USING (network, tx_hash)
        WHERE amount > 0 AND tx_hash IS NOT NULL AND from_address != to_address
            AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
    )
),
steps AS (
    SELECT a.network, a.contract_address, a.from_address AS sender, b.to_address AS receiver, [a.id, b.id] AS ids,
        a.t AS began, b.t AS reached
    FROM flows a JOIN flows b ON b.network = a.network AND b.contract_address = a.contract_address
        AND b.from_address = a.to_address AND b.t > a.t
),
circles AS (
    SELECT ids, reached - began AS duration FROM steps WHERE receiver = sender
    UNION ALL
    SELECT list_append(ids, c.id), c.t - began
    FROM steps s JOIN flows c ON c.network = s.network AND c.contract_address = s.contract_address
        AND c.from_address = receiver AND c.to_address = sender AND c.t > reached
)
SELECT flows.* EXCLUDE (id, t), circle_length, return_seconds
FROM flows JOIN (
    SELECT id, min(len(ids))::INT AS circle_length, min(duration) // 1000000 AS return_seconds
    FROM (SELECT *, unnest(ids) AS id FROM circles WHERE duration <= 168 * 3600 * 1000000::BIGINT) GROUP BY id
) USING (id)
