-- Every coin's decimal places on each known network, 6 unless stated.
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
    FROM coins, json_each(doc -> 'detail_platforms') e JOIN chain_map ON platform = e.key GROUP BY ALL
)
SELECT coin, network,
    CASE WHEN json_type(entry) = 'OBJECT' AND NOT json_exists(entry, 'decimal_place') THEN 6
        ELSE (entry ->> 'decimal_place')::INT END AS decimals
FROM entries
UNION ALL
SELECT subject, network, 6 FROM coins, (SELECT DISTINCT network FROM chain_map)
WHERE coalesce(len(json_keys(doc, 'detail_platforms')), 0) = 0
