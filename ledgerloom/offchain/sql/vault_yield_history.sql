-- The yield history of every vault download, assembled by following its page links.
WITH RECURSIVE fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM yield_responses WHERE endpoint = 'vault'
),
pages AS (
    FROM fetches
    QUALIFY row_number() OVER (PARTITION BY call_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
walked AS (
    SELECT * FROM pages WHERE page = 0
    UNION ALL
    SELECT p.* FROM walked w JOIN pages p ON p.call_id = w.call_id AND p.page = (w.doc ->> 'next_page')::BIGINT
        AND p.page > w.page
),
records AS (
    SELECT * EXCLUDE (body, doc), unnest(doc -> '$.data[*]') AS r,
        generate_subscripts(doc -> '$.data[*]', 1)::INT - 1 AS position
    FROM walked WHERE json_type(doc, '$.data') = 'ARRAY'
)
SELECT call_id, page, position, request.network AS network, lower(subject) AS vault,
    make_timestamp(seconds * 1000000) AS observed_at, (r ->> 'apy')::DOUBLE AS apy
FROM (SELECT *, (r ->> 'timestamp')::BIGINT AS seconds FROM records)
WHERE seconds >= coalesce(request.from_ts, seconds) AND seconds <= coalesce(request.to_ts, seconds)
