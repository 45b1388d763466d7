-- The swaps that another trader wrapped in a buy and a sell, each with its tightest wrap.
WITH swaps AS MATERIALIZED (
    SELECT *, row_number() OVER () AS swap_no FROM (
        SELECT DISTINCT * EXCLUDE (inserted_at) FROM ordered_swaps
        WHERE tx_index IS NOT NULL AND origin_from_address IS NOT NULL AND token_in != token_out
    )
)
SELECT network, block_number, pool_address, v.swap_id, v.tx_hash, v.tx_index, v.event_index, v.token_in, v.token_out,
    v.origin_from_address AS victim, f.origin_from_address AS attacker,
    f.tx_index AS front_tx_index, b.tx_index AS back_tx_index, b.amount_out - f.amount_in AS attacker_net,
    count(DISTINCT f.origin_from_address) OVER (PARTITION BY v.swap_no) AS attackers
FROM swaps v
JOIN swaps f USING (network, block_number, pool_address)
JOIN swaps b USING (network, block_number, pool_address)
WHERE f.origin_from_address != v.origin_from_address AND b.origin_from_address = f.origin_from_address
    AND f.token_in = v.token_in AND f.token_out = v.token_out AND f.tx_index < v.tx_index
    AND b.token_in = v.token_out AND b.token_out = v.token_in AND b.tx_index > v.tx_index
QUALIFY row_number() OVER (
    PARTITION BY v.swap_no ORDER BY f.tx_index DESC, b.tx_index, attacker, attacker_net DESC NULLS LAST
) = 1
