source, timezone('UTC', ingest_time) AS ingest_time,
timezone('UTC', ingest_time) + to_milliseconds(coalesce(fetch_ms, 0)) AS arrived_at
