-- Market capitalization against fully diluted value of the coins on each network.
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
),
market_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'markets'
),
market_records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$[*]') AS r, generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS position
    FROM market_fetches WHERE json_type(doc, '$') = 'ARRAY'
),
last_market AS (
    FROM market_records WHERE (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r ->> 'id' ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
directory AS (
    SELECT r ->> 'id' AS coin, e.key AS platform, e.value ->> '$' AS contract_address, r ->> 'symbol' AS symbol,
        r ->> 'name' AS name
    FROM last_listed LEFT JOIN json_each(r -> 'platforms') e ON true
),
valuations AS (
    SELECT r ->> 'id' AS coin, (r ->> 'market_cap')::DOUBLE AS cap, (r ->> 'fdv')::DOUBLE AS diluted FROM last_market
)
SELECT network, count(*) AS coins, count(cap) AS valued_coins, sum(cap) AS market_cap, sum(diluted) AS fdv,
    sum(cap) / sum(diluted) AS circulating_share
FROM (SELECT DISTINCT coin, network FROM directory JOIN chain_map USING (platform) WHERE contract_address <> '')
LEFT JOIN (FROM valuations WHERE cap > 0 AND diluted > 0) USING (coin)
GROUP BY ALL
