-- The most recent result of every saved query, cell by cell.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM query_responses WHERE endpoint = 'saved'
),
results AS (
    FROM fetches WHERE json_type(doc, '$.result.rows') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.result.rows[*]') AS r,
        generate_subscripts(doc -> '$.result.rows[*]', 1)::INT - 1 AS position
    FROM results WHERE json_type(doc, '$.result.rows') = 'ARRAY'
),
cells AS (
    SELECT subject AS query_num, position, e.id AS key_order, e.key AS column_name, e.value ->> '$' AS text,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END AS kind
    FROM records, json_each(r) e WHERE json_type(r) = 'OBJECT'
)
SELECT query_num, position + 1 AS row_no, column_name, kind, CASE WHEN kind = 'string' THEN text END AS text_value,
    (CASE WHEN kind = 'number' THEN text END)::DOUBLE AS number_value,
    (CASE WHEN kind = 'boolean' THEN text END)::BOOLEAN AS bool_value
FROM cells
