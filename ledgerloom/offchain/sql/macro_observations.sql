-- The raw observations of every stored response about an economic series.
WITH fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM macro_responses
),
observations AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.observations[*]') AS r,
        generate_subscripts(doc -> '$.observations[*]', 1)::INT - 1 AS position
    FROM fetches WHERE json_type(doc, '$.observations') = 'ARRAY'
)
SELECT response_id, position, subject AS series, r ->> 'date' AS date_text, r ->> 'value' AS value_text,
    r ->> 'published' AS published
FROM observations
WHERE request.start_date IS NULL OR request.end_date IS NULL
    OR CASE WHEN regexp_full_match(r ->> 'date', '\d{4}-\d\d-\d\d') THEN try_cast(r ->> 'date' AS DATE) END
        BETWEEN request.start_date AND request.end_date
