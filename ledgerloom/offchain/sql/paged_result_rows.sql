-- The result pages of every warehouse query run, concatenated into typed rows.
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
SELECT subject AS run_id, row_number() OVER (PARTITION BY subject ORDER BY page, position) AS row_no,
    CASE WHEN regexp_full_match(r ->> 'dt', '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(r ->> 'dt' AS TIMESTAMPTZ)::TIMESTAMP END AS dt,
    r ->> 'symbol' AS symbol, (r ->> 'stablecoin_volume')::DOUBLE AS stablecoin_volume,
    (r ->> 'tx_count')::BIGINT AS tx_count
FROM records
