SELECT response_id AS poll_id, source, timezone('UTC', ingest_time) AS ingest_time,
       CASE WHEN ok THEN 'ok' WHEN http_status >= 400 THEN 'http_error' ELSE 'error' END AS outcome, http_status,
       CASE WHEN ok THEN strlen(regexp_replace(body, '[\r\n]', '', 'g')) END AS payload_bytes, fetch_ms,
       NULL::BIGINT AS hdfs_ms, NULL::INTEGER AS kafka_partition, NULL::BIGINT AS kafka_offset,
       CASE WHEN NOT ok THEN left(body, 300) END AS error_text
FROM (SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS ok FROM feed_responses)
