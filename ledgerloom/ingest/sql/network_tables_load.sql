-- Store the chain tables by network, and account for the rows that read back.
WITH all_rows AS (
    SELECT 'token_transfers' AS table_name, network, block_timestamp AS happened_at, inserted_at,
        to_json(struct_update(t, inserted_at := NULL)) AS content
    FROM token_transfers t
    UNION ALL
    SELECT 'dex_swaps' AS table_name, network, block_timestamp AS happened_at, inserted_at,
        to_json(struct_update(t, inserted_at := NULL)) AS content
    FROM dex_swaps t
    UNION ALL
    SELECT 'prices_hourly' AS table_name, network, price_hour AS happened_at, inserted_at,
        to_json(struct_update(t, inserted_at := NULL)) AS content
    FROM prices_hourly t
    UNION ALL
    SELECT 'balance_deltas' AS table_name, network, block_timestamp AS happened_at, inserted_at,
        to_json(struct_update(t, inserted_at := NULL)) AS content
    FROM balance_deltas t
    UNION ALL
    SELECT 'current_balances', network, NULL, NULL, to_json(t) FROM current_balances t
)
SELECT table_name, network, happened_at::DATE AS day, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
    count(*) FILTER (inserted_at > happened_at + INTERVAL 24 HOUR) AS late_rows
FROM all_rows GROUP BY ALL
