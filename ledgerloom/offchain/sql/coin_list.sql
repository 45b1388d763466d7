-- The coin directory, with each coin's contract address on every platform.
WITH listed_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'list'
),
listed_records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$[*]') AS r, generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS position
    FROM listed_fetches WHERE json_type(doc, '$') = 'ARRAY'
),
last_listed AS (
    FROM listed_records WHERE (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r ->> 'id' ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT r ->> 'id' AS coin, e.key AS platform, e.value ->> '$' AS contract_address, r ->> 'symbol' AS symbol,
    r ->> 'name' AS name
FROM last_listed LEFT JOIN json_each(r -> 'platforms') e ON true
