-- The columns and types of every saved query, over all its stored results.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM query_responses WHERE endpoint = 'saved'
),
records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.result.rows[*]') AS r,
        generate_subscripts(doc -> '$.result.rows[*]', 1)::INT - 1 AS position
    FROM fetches WHERE json_type(doc, '$.result.rows') = 'ARRAY'
),
cells AS (
    SELECT subject AS query_num, position, e.id AS key_order, e.key AS column_name, e.value ->> '$' AS text,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END AS kind
    FROM records, json_each(r) e WHERE json_type(r) = 'OBJECT'
)
SELECT query_num, column_name,
    CASE count(DISTINCT kind) FILTER (kind <> 'null') WHEN 0 THEN 'null' WHEN 1 THEN min(kind) FILTER (kind <> 'null')
        ELSE 'mixed' END AS value_type,
    count(*) FILTER (kind <> 'null') AS value_rows, count(*) FILTER (kind = 'null') AS null_rows,
    row_count - count(*) AS absent_rows
FROM cells JOIN (SELECT subject AS query_num, count(*) AS row_count FROM records GROUP BY ALL) USING (query_num)
GROUP BY query_num, column_name, row_count
