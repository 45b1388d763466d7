-- Every coin's contract address on each known network.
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
)
SELECT coin, network, entry ->> '$' AS contract_address FROM entries
