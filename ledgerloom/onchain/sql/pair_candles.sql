-- Open, high, low, close and volume-weighted price of every traded pair.
WITH trades AS (
    SELECT *, token_in AS base_token, token_out AS quote_token, amount_in AS base, amount_out AS quote
    FROM dex_swaps WHERE token_in < token_out
    UNION ALL
    SELECT *, token_out, token_in, amount_out, amount_in FROM dex_swaps WHERE token_in > token_out
)
SELECT network, base_token, quote_token, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt,
    first(quote / base ORDER BY block_timestamp, tx_hash NULLS LAST, event_index, quote / base) AS open,
    max(quote / base) AS high,
    min(quote / base) AS low,
    last(quote / base ORDER BY block_timestamp, tx_hash NULLS LAST, event_index, quote / base) AS close,
    sum(base) AS base_volume, sum(quote) AS quote_volume, sum(quote) / sum(base) AS vwap, count(*) AS swaps
FROM trades WHERE base > 0 AND quote > 0 GROUP BY ALL
