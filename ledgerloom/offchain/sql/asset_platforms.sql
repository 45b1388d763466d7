-- The directory of chains, with the network that each one maps to.
WITH platform_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'platforms'
),
platform_records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$[*]') AS r, generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS position
    FROM platform_fetches WHERE json_type(doc, '$') = 'ARRAY'
),
last_platform AS (
    FROM platform_records WHERE (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r ->> 'id' ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT r ->> 'id' AS platform, r ->> 'name' AS name, (r ->> 'chain_identifier')::BIGINT AS chain_identifier, network
FROM last_platform LEFT JOIN chain_map m ON m.platform = (r ->> 'id')
