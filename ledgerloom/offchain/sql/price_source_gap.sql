-- The market data provider's daily prices against the chains' own.
WITH coin_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'coin'
),
coins AS (
    FROM coin_fetches WHERE (doc ->> '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
entries AS (
    SELECT subject AS coin, network, last(e.value ORDER BY e.id) AS entry
    FROM coins, json_each(doc -> 'platforms') e JOIN chain_map ON platform = e.key GROUP BY ALL
),
ranges AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'range'
),
pairs AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.prices[*]') AS r,
        generate_subscripts(doc -> '$.prices[*]', 1)::INT - 1 AS position
    FROM ranges WHERE json_type(doc, '$.prices') = 'ARRAY'
),
points AS (
    SELECT *, subject AS coin, coalesce(request.quote_currency, 'usd') AS quote_currency,
        (r ->> 0)::BIGINT AS millis, (r ->> 1)::DOUBLE AS price
    FROM pairs
),
market AS (
    SELECT coin, make_timestamp(millis * 1000)::DATE AS day, avg(price) AS market_price
    FROM points WHERE quote_currency = 'usd' AND price > 0 GROUP BY ALL
),
chain AS (
    SELECT network, token_address, price_hour::DATE AS day, avg(price) AS chain_price FROM prices_hourly WHERE price > 0
        GROUP BY ALL
)
SELECT coin, network, day, token_address, market_price, chain_price, market_price / chain_price AS ratio
FROM (SELECT coin, network, lower(entry ->> '$') AS token_address FROM entries)
JOIN market USING (coin) JOIN chain USING (network, token_address, day)
