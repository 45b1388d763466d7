-- Every download of the USD market table, assembled from its pages.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'markets'
),
pages AS (
    FROM fetches WHERE page >= 1
    QUALIFY row_number() OVER (PARTITION BY call_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
taken AS (
    FROM pages WHERE json_array_length(doc, '$') > 0
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY page) = page
),
records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$[*]') AS r, generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS position
    FROM taken WHERE json_type(doc, '$') = 'ARRAY'
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY page, position) AS row_no,
    CASE WHEN request.ids IS NOT NULL THEN 'ids' WHEN request.category IS NOT NULL THEN 'category'
        ELSE 'all' END AS scope,
    request.category AS category, r ->> 'id' AS coin, r ->> 'symbol' AS symbol, (r ->> 'price')::DOUBLE AS price,
    (r ->> 'market_cap')::DOUBLE AS market_cap, (r ->> 'fdv')::DOUBLE AS fdv
FROM records
