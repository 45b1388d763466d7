-- Set every unusable response aside, with its body and the reason.
WITH responses AS (
    SELECT 'query_responses' AS source_table, response_id, endpoint, http_status, body FROM query_responses
    UNION ALL
    SELECT 'yield_responses' AS source_table, response_id, endpoint, http_status, body FROM yield_responses
    UNION ALL
    SELECT 'market_responses' AS source_table, response_id, endpoint, http_status, body FROM market_responses
    UNION ALL
    SELECT 'macro_responses' AS source_table, response_id, endpoint, http_status, body FROM macro_responses
),
judged AS (
    SELECT source_table, response_id, endpoint,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.error') <> 'NULL' THEN 'error_reply'
            WHEN endpoint IN ('run', 'saved') AND json_type(doc, '$.result.rows') = 'ARRAY' THEN NULL
            WHEN endpoint IN ('pools', 'chart', 'vault') AND json_type(doc, '$.data') = 'ARRAY' THEN NULL
            WHEN endpoint = 'range' AND json_type(doc, '$.prices') = 'ARRAY' THEN NULL
            WHEN endpoint = 'observations' AND json_type(doc, '$.observations') = 'ARRAY' THEN NULL
            WHEN endpoint IN ('markets', 'list', 'platforms') AND json_type(doc) = 'ARRAY' THEN NULL
            WHEN endpoint = 'coin' AND json_type(doc, '$.id') <> 'NULL' THEN NULL
            WHEN endpoint = 'spot' AND json_type(doc) = 'OBJECT' THEN NULL
            ELSE 'wrong_shape'
        END AS reason
    FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM responses)
)
SELECT * FROM judged WHERE reason IS NOT NULL
