-- The latest spot price of every token contract that was asked for.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'spot'
),
asked AS (
    SELECT request.platform AS platform, lower(subject) AS token_address,
        coalesce(request.quote_currency, 'usd') AS quote_currency,
        last(doc ORDER BY fetched_at, response_id) FILTER (json_type(doc) = 'OBJECT') AS doc,
        max(fetched_at) FILTER (json_type(doc) = 'OBJECT') AS fetched_at
    FROM fetches GROUP BY ALL
)
SELECT platform, token_address, quote_currency,
    (SELECT (e.value ->> quote_currency)::DOUBLE FROM json_each(doc) e WHERE lower(e.key) = token_address
    ORDER BY e.id LIMIT 1) AS price,
    fetched_at::TIMESTAMP AS fetched_at
FROM asked
