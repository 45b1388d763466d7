-- Contracts that share a symbol, and that reports by symbol therefore merge.
WITH in_transfers AS (
    SELECT network, symbol, contract_address, count(*) AS moved FROM token_transfers GROUP BY ALL
),
in_prices AS (
    SELECT network, symbol, token_address AS contract_address, count(*) AS priced FROM prices_hourly GROUP BY ALL
)
SELECT network, symbol, contract_address, count(*) OVER (PARTITION BY network, symbol) AS contracts,
    coalesce(moved, 0) AS transfer_rows, coalesce(priced, 0) AS price_rows,
    row_number() OVER (PARTITION BY network, symbol ORDER BY moved DESC NULLS LAST, contract_address) = 1 AS is_main
FROM in_transfers FULL JOIN in_prices USING (network, symbol, contract_address)
WHERE symbol IS NOT NULL QUALIFY contracts >= 2
