-- The exact number of addresses that use either and both tokens of every traded pair.
WITH pairs AS (
    SELECT DISTINCT network, least(token_in, token_out) AS token_a, greatest(token_in, token_out) AS token_b
    FROM dex_swaps WHERE token_in <> token_out
),
appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
),
users AS (
    SELECT network, contract_address, list(DISTINCT address) AS addresses FROM appearances WHERE address IS NOT NULL
        GROUP BY ALL
)
SELECT network, token_a, token_b, len(list_distinct(coalesce(a, []) || coalesce(b, []))) AS either,
    len(list_intersect(coalesce(a, []), coalesce(b, []))) AS shared
FROM pairs
LEFT JOIN (SELECT network, contract_address AS token_a, addresses AS a FROM users) USING (network, token_a)
LEFT JOIN (SELECT network, contract_address AS token_b, addresses AS b FROM users) USING (network, token_b)
