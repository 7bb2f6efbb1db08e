SELECT DISTINCT *, timezone('UTC', ingest_time) AS polled_at, outcome = 'ok' AS ok, $ingest_hour FROM poll_log
