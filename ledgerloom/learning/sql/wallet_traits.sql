-- How often, how widely and how much each wallet transfers and swaps.
WITH moved AS (
    SELECT network, origin_from_address AS wallet, count(DISTINCT tx_hash) AS transactions,
        count(DISTINCT contract_address) AS tokens,
        count(DISTINCT block_timestamp::DATE) AS active_days,
        coalesce(avg(amount_usd) FILTER (amount_usd > 0), 0) AS mean_usd
    FROM token_transfers WHERE origin_from_address IS NOT NULL GROUP BY ALL
),
swapped AS (
    SELECT network, origin_from_address AS wallet, count(DISTINCT tx_hash) AS hashes FROM dex_swaps GROUP BY ALL
)
SELECT moved.*, coalesce(hashes, 0) AS swap_transactions FROM moved LEFT JOIN swapped USING (network, wallet)
