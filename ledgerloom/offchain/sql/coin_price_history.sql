-- One price series per coin and currency, stitched together from overlapping ranges.
WITH ranges AS (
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
)
SELECT coin, quote_currency, make_timestamp(millis * 1000) AS observed_at,
    last(price ORDER BY fetched_at, response_id, position) AS price
FROM points
WHERE millis >= coalesce(request.from_ts * 1000, millis) AND millis <= coalesce(request.to_ts * 1000, millis)
GROUP BY ALL
