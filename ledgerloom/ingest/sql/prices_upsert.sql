-- Keep one current price per token and hour as late prices and revisions load.
SELECT network, token_address, price_hour::TIMESTAMP AS price_hour, symbol, price, inserted_at::TIMESTAMP AS inserted_at
FROM prices_hourly WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY network, token_address, price_hour ORDER BY inserted_at DESC, price DESC,
    symbol NULLS LAST) = 1
