-- The non-swap transfers of positive value between two different holders.
WITH kept AS (
    SELECT * FROM token_transfers t
    WHERE amount_usd IS NOT NULL AND tx_hash IS NOT NULL
        AND NOT EXISTS (FROM dex_swaps s WHERE s.network = t.network AND s.tx_hash = t.tx_hash)
)
SELECT network, from_address, to_address, block_timestamp::TIMESTAMP AS block_timestamp, amount_usd
FROM kept
WHERE amount_usd > 0 AND from_address <> to_address
    AND from_address <> '0x' || repeat('0', 40) AND to_address <> '0x' || repeat('0', 40)
