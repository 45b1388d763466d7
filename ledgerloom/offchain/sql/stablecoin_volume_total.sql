-- The grand total of the stablecoin volume series in each query run.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM query_responses WHERE endpoint = 'run'
),
pages AS (
    FROM fetches WHERE page >= 1
    QUALIFY row_number() OVER (PARTITION BY subject, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
taken AS (
    FROM pages WHERE json_array_length(doc, '$.result.rows') > 0
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY page) = page
),
records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.result.rows[*]') AS r,
        generate_subscripts(doc -> '$.result.rows[*]', 1)::INT - 1 AS position
    FROM taken WHERE json_type(doc, '$.result.rows') = 'ARRAY'
)
SELECT subject AS run_id, count(position) AS row_count,
    count(position) - count(r ->> 'stablecoin_volume') AS missing_values,
    coalesce(sum((r ->> 'stablecoin_volume')::DOUBLE), 0) AS total_volume
FROM (SELECT DISTINCT subject FROM fetches) LEFT JOIN records USING (subject) GROUP BY ALL
