-- Which paged downloads were cut short, and the page to resume each from.
WITH runs AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM query_responses WHERE endpoint = 'run'
),
markets AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'markets'
),
fetches AS (
    SELECT endpoint, call_id, page, fetched_at, response_id,
        CASE WHEN json_type(doc, '$.result.rows') = 'ARRAY' THEN json_array_length(doc, '$.result.rows') END AS n
    FROM runs
    UNION ALL
    SELECT endpoint, call_id, page, fetched_at, response_id, CASE WHEN json_type(doc) = 'ARRAY'
        THEN json_array_length(doc) END
    FROM markets
),
pages AS (
    FROM fetches WHERE page >= 1
    QUALIFY row_number() OVER (PARTITION BY endpoint, call_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
    UNION ALL BY NAME SELECT DISTINCT endpoint, call_id, 0 AS page FROM fetches
),
stops AS (
    SELECT endpoint, call_id, list_min([p FOR p IN generate_series(1, len(filled) + 1)
        IF NOT list_contains(filled, p)]) AS stop_page
    FROM (SELECT endpoint, call_id, coalesce(list(page) FILTER (n > 0), []) AS filled FROM pages GROUP BY ALL)
)
SELECT endpoint, call_id,
    CASE WHEN NOT bool_or(page = stop_page) THEN 'missing_page' WHEN bool_or(page = stop_page AND n = 0) THEN 'complete'
        ELSE 'failed_page' END AS state,
    stop_page::INT AS stop_page, coalesce(sum(n) FILTER (page < stop_page), 0)::BIGINT AS rows_kept,
    coalesce(sum(n) FILTER (page > stop_page), 0)::BIGINT AS rows_stranded
FROM pages JOIN stops USING (endpoint, call_id) GROUP BY endpoint, call_id, stop_page
