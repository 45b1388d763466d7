-- Daily mints and burns of every token, with its running net issuance.
WITH issued AS (
    SELECT *, '0x' || repeat('0', 40) AS nobody FROM token_transfers WHERE from_address = nobody OR to_address = nobody
),
transfers AS (
    SELECT DISTINCT * EXCLUDE (amount_usd, inserted_at) FROM issued
    QUALIFY tx_hash IS NULL OR 1 = row_number() OVER (
        PARTITION BY network, tx_hash, event_index
        ORDER BY inserted_at DESC, amount DESC, block_timestamp DESC, contract_address DESC, from_address DESC,
            to_address DESC
    )
),
daily AS (
    SELECT network, contract_address, block_timestamp::DATE AS day,
        coalesce(sum(amount) FILTER (from_address = nobody), 0) AS minted,
        coalesce(sum(amount) FILTER (to_address = nobody), 0) AS burned
    FROM transfers WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT *, sum(minted - burned) OVER (PARTITION BY network, contract_address ORDER BY day) AS net_issued
FROM daily
