-- How often each address appears as signer or callee, beside its network's total.
WITH appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
)
SELECT network, address, count(*) AS appearances,
    sum(count(*)) OVER (PARTITION BY network)::BIGINT AS network_appearances
FROM appearances WHERE address IS NOT NULL GROUP BY network, address
