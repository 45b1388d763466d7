-- Whether each warehouse query run completed, failed, timed out or is still pending.
WITH fetches AS (
    SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM query_responses WHERE endpoint = 'run' AND page = 1
),
polls AS (
    SELECT subject AS run_id, fetched_at, doc, row_number() OVER w AS poll, min(fetched_at) OVER w AS started_at,
        CASE
            WHEN json_type(doc, '$.result.rows') = 'ARRAY' THEN 'completed'
            WHEN (doc ->> '$.error.message') ILIKE '%not yet completed%' THEN 'waiting'
            ELSE 'failed'
        END AS state
    FROM fetches WINDOW w AS (PARTITION BY subject ORDER BY fetched_at, response_id) QUALIFY poll <= 10
)
SELECT run_id,
    CASE WHEN state <> 'waiting' THEN state WHEN poll = 10 THEN 'timed_out' ELSE 'pending' END AS outcome,
    poll::INT AS polls, date_sub('second', started_at, fetched_at) AS waited_seconds,
    CASE WHEN state = 'failed' THEN doc ->> '$.error.message' END AS error_message
FROM polls
QUALIFY poll = coalesce(min(poll) FILTER (state <> 'waiting') OVER (PARTITION BY run_id),
    max(poll) OVER (PARTITION BY run_id))
