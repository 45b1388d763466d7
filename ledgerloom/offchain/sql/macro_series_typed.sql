-- The latest version of every economic series as dated numbers.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM macro_responses
),
last_fetches AS (
    FROM fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
observations AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.observations[*]') AS r,
        generate_subscripts(doc -> '$.observations[*]', 1)::INT - 1 AS position
    FROM last_fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(r ->> 'date', '\d{4}-\d\d-\d\d')
        THEN try_cast(r ->> 'date' AS DATE) END AS obs_date,
        CASE WHEN regexp_full_match(r ->> 'value', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(r ->> 'value' AS DOUBLE)) THEN (r ->> 'value')::DOUBLE END AS value
    FROM observations
)
SELECT subject AS series, position, obs_date, value, r ->> 'published' AS published FROM typed
