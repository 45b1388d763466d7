-- How many transfers drop out of the wallet flows each day, and why.
WITH classified AS (
    SELECT *,
        CASE
            WHEN tx_hash IS NULL THEN 'no_hash'
            WHEN EXISTS (FROM dex_swaps s WHERE s.network = t.network AND s.tx_hash = t.tx_hash) THEN 'in_swap'
            WHEN amount_usd IS NULL THEN 'no_value'
            ELSE 'kept'
        END AS class,
        tx_hash NOT IN (SELECT s.tx_hash FROM dex_swaps s WHERE s.network = t.network) AS survives
    FROM token_transfers t
)
SELECT network, block_timestamp::DATE AS day, count(*) AS transfers,
    count(*) FILTER (class = 'no_hash') AS no_hash, count(*) FILTER (class = 'in_swap') AS in_swap,
    count(*) FILTER (class = 'no_value') AS no_value, count(*) FILTER (class = 'kept') AS kept,
    count(amount_usd) FILTER (survives) AS kept_strict
FROM classified GROUP BY ALL
