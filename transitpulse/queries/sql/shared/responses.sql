SELECT *, ok AND row_number() OVER (PARTITION BY path, ok ORDER BY polled_at DESC, response_id DESC) = 1 AS kept
FROM (
    SELECT DISTINCT response_id, source, timezone('UTC', ingest_time) AS polled_at, $ingest_hour,
           coalesce(http_status < 400 AND json_valid(body), false) AS ok,
           regexp_replace(body, '[\r\n]', '', 'g') AS content,
           '/data/pt/raw/source=' || source
               || strftime(polled_at, '/dt=%Y-%m-%d/hr=%H/feed_%Y%m%dT%H%M%SZ.json') AS path
    FROM feed_responses
)
